SELECT id, (row_number() OVER in_order)::INTEGER AS version, record_id, fetched_at AS valid_from,
       lead(fetched_at) OVER in_order AS valid_to, agentId, duration, message_count
FROM (
    SELECT * FROM (
        SELECT DISTINCT ON (record_id) *, {source_fields chat} AS content
        FROM delivered_chats AS chat WHERE id IS NOT NULL)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY fetched_at, record_id))
WINDOW in_order AS (PARTITION BY id ORDER BY fetched_at, record_id)
