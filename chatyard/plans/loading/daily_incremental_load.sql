WITH batch AS (
    SELECT * FROM pulled_chats WHERE is_latest AND date_from = '2024-01-30' AND date_to = '2024-01-30')
SELECT id, visitorId, agentId, startDate, duration, message_count, chat_start_timestamp, chat_date,
       ingestion_timestamp
FROM (
    SELECT * FROM table_chats AS stored
    WHERE NOT EXISTS (FROM batch WHERE stored.chat_date BETWEEN date_from AND date_to)
    UNION ALL BY NAME FROM batch)
