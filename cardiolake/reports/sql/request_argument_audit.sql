SELECT requested_at::DATE AS requested_day, endpoint, count(*) AS requests,
    count(*) FILTER (page_limit IS NULL) AS refused_limits,
    count(*) FILTER (try_cast(limit_arg AS DOUBLE) > page_limit) AS capped_limits,
    count(*) FILTER (
        CASE endpoint
            WHEN '/risk-summary' THEN risk_arg <> '' OR sex_arg <> ''
            ELSE risk_arg NOT IN ('', 'alto', 'bajo')
        END
    ) AS ignored_filters
FROM {{limited_requests}}
GROUP BY ALL
