SELECT id, visitorId, agentId, startDate, duration, message_count, chat_start_timestamp, chat_date,
       ingestion_timestamp
FROM (
    SELECT DISTINCT * FROM table_chats
    QUALIFY id IS NULL OR ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY id))
