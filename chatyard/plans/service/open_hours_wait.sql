-- The wait's overlap with each day's opening hours, summed over the days it touches.
WITH days AS (
    SELECT id, agentId, asked_ms, replied_ms,
           unnest(generate_series(epoch_ms(asked_ms)::DATE - 1, epoch_ms(replied_ms)::DATE,
                                  INTERVAL 1 DAY))::TIMESTAMP AS day
    FROM first_exchanges WHERE replied_ms <= epoch_ms(TIMESTAMP '2024-01-31 18:00:00'))
SELECT id, agentId, replied_ms - asked_ms AS wait_ms,
       sum(CASE WHEN isodow(day) > 5 THEN 0 ELSE greatest(0,
           least(replied_ms, epoch_ms(timezone('America/New_York', day + INTERVAL 17 HOUR)))
           - greatest(asked_ms, epoch_ms(timezone('America/New_York', day + INTERVAL 9 HOUR))))
           END)::BIGINT AS open_wait_ms
FROM days GROUP BY ALL
