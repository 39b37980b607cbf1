SELECT (row_number() OVER (ORDER BY scored_at DESC NULLS LAST, prediction_id))::INTEGER AS list_rank, id,
    prediction_label, probability, scored_at_iso, age, sex, least(count(*) OVER (), 200)::INTEGER AS total
FROM {{client_documents}}
QUALIFY list_rank <= 200
