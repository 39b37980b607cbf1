WITH paced AS (
    SELECT scored_at,
        count(*) OVER (PARTITION BY scored_at) AS in_batch,
        count(*) OVER (PARTITION BY date_trunc('minute', scored_at)) AS in_minute
    FROM stored_predictions
    WHERE scored_at IS NOT NULL
)
SELECT scored_at::DATE AS scored_day, count(DISTINCT scored_at) AS batches, count(*) AS documents,
    max(in_batch) AS largest_batch, max(in_minute) AS peak_per_minute,
    (epoch_us(max(scored_at)) - epoch_us(min(scored_at))) / 1e6 / nullif(batches - 1, 0) AS mean_spacing_seconds
FROM paced
GROUP BY scored_day
