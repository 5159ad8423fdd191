SELECT id, state, asked_at, replied_at,
       CASE WHEN replied_at <= asked_at + INTERVAL 24 HOUR THEN 'kept'
            WHEN replied_at IS NOT NULL THEN 'late'
            WHEN clock > asked_at + INTERVAL 24 HOUR THEN 'overdue' ELSE 'pending' END AS outcome
FROM (
    SELECT id, state, TIMESTAMP '2024-01-31 18:00:00' AS clock, epoch_ms(asked_ms) AS asked_at,
           CASE WHEN replied_ms <= epoch_ms(clock) THEN epoch_ms(replied_ms) END AS replied_at
    FROM first_exchanges WHERE state <> 'online' AND asked_ms <= epoch_ms(clock))
