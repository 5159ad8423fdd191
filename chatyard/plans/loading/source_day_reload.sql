WITH batch AS (
    SELECT * FROM pulled_chats
    WHERE is_latest AND date_from = '2024-01-08' AND date_to = '2024-01-12'
      AND {desk_time chat_start_timestamp}::DATE BETWEEN date_from AND date_to),
kept AS (
    SELECT * FROM table_chats
    WHERE ({desk_time chat_start_timestamp}::DATE BETWEEN '2024-01-08' AND '2024-01-12') IS NOT TRUE
       OR NOT EXISTS (FROM batch))
SELECT id, visitorId, agentId, startDate, duration, message_count, chat_start_timestamp, chat_date,
       ingestion_timestamp
FROM (FROM kept UNION ALL BY NAME FROM batch)
