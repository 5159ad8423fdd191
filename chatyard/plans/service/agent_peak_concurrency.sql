WITH spans AS (
    SELECT id, agentId, chat_start_timestamp AS opened, opened + to_seconds(duration) AS closed
    FROM current_chats WHERE chat_date IS NOT NULL AND agentId <> '' AND duration BETWEEN 1 AND 86400),
measured AS (
    SELECT *, (SELECT count(*) FROM spans AS other
               WHERE other.agentId = span.agentId
                 AND other.opened <= span.opened AND span.opened < other.closed) AS open_chats,
           max(closed) OVER (PARTITION BY agentId ORDER BY opened, id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM spans AS span)
SELECT agentId, count(*) AS chats, max(open_chats) AS peak_chats,
       first(opened ORDER BY open_chats DESC, opened) AS peak_at,
       sum(greatest(0, date_diff('second', greatest(opened, busy_until), closed)))::BIGINT AS busy_seconds
FROM measured GROUP BY agentId
