-- The distinct requests to an endpoint that takes a limit, with the limit that applies; null if it is refused.
SELECT DISTINCT request_id, requested_at, endpoint, risk_arg, sex_arg, limit_arg,
    CASE
        WHEN limit_arg IS NULL THEN default_limit
        WHEN regexp_full_match(limit_arg, ' *\+?[0-9]*[1-9][0-9]* *')
            THEN least(try_cast(limit_arg AS DOUBLE), max_limit)
    END::INTEGER AS page_limit
FROM report_requests
JOIN (VALUES ('/patients', 100, 500), ('/predictions', 200, 1000), ('/risk-summary', 20, 100))
    AS limits(endpoint, default_limit, max_limit) USING (endpoint)
