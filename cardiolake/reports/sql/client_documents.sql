-- The stored documents with their id and time as clients see them.
SELECT *, prediction_id::VARCHAR AS id,
    replace(strftime(scored_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS scored_at_iso
FROM stored_predictions
