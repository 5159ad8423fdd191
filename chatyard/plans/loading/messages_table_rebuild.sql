SELECT id AS chat_id, visitorId AS visitor_id, agentId AS agent_id, chat_date, chat_start_timestamp,
       message.type AS message_type, message.nickname AS sender_nickname,
       message.timestamp AS message_timestamp_ms, message.body AS message_body,
       {millis_text message.timestamp} AS message_timestamp,
       TIMESTAMP '2024-01-31 18:00:00' AS ingestion_timestamp
FROM (SELECT * EXCLUDE (messages), unnest(messages) AS message FROM delivered_chats)
