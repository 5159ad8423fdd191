SELECT chat_month, state, asked, answered, mean_wait_ms,
       waits[(answered * 50 + 99) // 100] AS p50_wait_ms, waits[(answered * 90 + 99) // 100] AS p90_wait_ms
FROM (
    SELECT date_trunc('month', chat_start_timestamp)::DATE AS chat_month, state, count(*) AS asked,
           count(replied_ms) AS answered, avg(replied_ms - asked_ms) AS mean_wait_ms,
           list(replied_ms - asked_ms ORDER BY replied_ms - asked_ms NULLS LAST) AS waits
    FROM first_exchanges GROUP BY 1, 2)
