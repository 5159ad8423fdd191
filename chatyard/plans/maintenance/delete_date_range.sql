SELECT id, visitorId, agentId, startDate, duration, message_count, chat_start_timestamp, chat_date,
       ingestion_timestamp
FROM table_chats
WHERE (chat_date BETWEEN '2023-01-01' AND '2023-06-30' OR chat_date = '2024-01-30') IS NOT TRUE
