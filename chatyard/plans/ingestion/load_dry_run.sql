WITH modes(mode, window_start, window_end) AS (
    VALUES ('full', DATE '2023-01-01', DATE '2024-01-30'),
           ('incremental', DATE '2024-01-30', DATE '2024-01-30')),
pulled AS (
    SELECT mode, id, chat_date NOT BETWEEN window_start AND window_end AS is_outside
    FROM modes JOIN current_chats
      ON {desk_time chat_start_timestamp}::DATE BETWEEN window_start AND window_end),
deleted AS (
    SELECT mode, id, count(*) AS copies
    FROM modes JOIN table_chats ON chat_date BETWEEN window_start AND window_end
    WHERE mode IN (SELECT mode FROM pulled) GROUP BY mode, id),
lost AS (
    SELECT mode FROM deleted
    JOIN (SELECT id, count(*) AS copies FROM table_chats GROUP BY id) USING (id, copies)
    ANTI JOIN pulled USING (mode, id))
SELECT *, (SELECT count(*) FROM pulled WHERE mode = modes.mode) AS chats_to_pull,
       (SELECT count(*) FROM pulled WHERE mode = modes.mode AND is_outside) AS outside_window,
       (SELECT coalesce(sum(copies), 0)::BIGINT FROM deleted WHERE mode = modes.mode) AS rows_to_delete,
       (SELECT count(*) FROM lost WHERE mode = modes.mode) AS ids_lost
FROM modes
