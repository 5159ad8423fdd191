SELECT DISTINCT id AS chat_id, message.type AS message_type, message.nickname AS sender_nickname,
       message.timestamp AS message_timestamp_ms, message.body AS message_body
FROM (SELECT id, unnest(messages) AS message FROM chat_records)
WHERE id IS NOT NULL AND message IS NOT NULL
