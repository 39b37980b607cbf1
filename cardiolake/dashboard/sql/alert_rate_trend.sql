WITH calendar AS (
    SELECT unnest(generate_series(min(scored_at)::DATE, max(scored_at)::DATE, INTERVAL 1 DAY))::DATE AS scored_day
    FROM stored_predictions
), daily AS (
    SELECT scored_day, count(prediction_id) AS documents, count(*) FILTER (prediction_label = 'riesgo') AS alerts
    FROM calendar
    LEFT JOIN stored_predictions ON scored_at::DATE = scored_day
    GROUP BY scored_day
)
SELECT *, alerts / nullif(documents, 0) AS alert_rate,
    sum(alerts) OVER seven_days / nullif(sum(documents) OVER seven_days, 0) AS alert_rate_7d,
    (sum(alerts) OVER (ORDER BY scored_day))::BIGINT AS cumulative_alerts
FROM daily
WINDOW seven_days AS (ORDER BY scored_day ROWS 6 PRECEDING)
