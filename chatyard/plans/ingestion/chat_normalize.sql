SELECT record_id, id, chat_date, visitorName, agentName, duration, message_count, chat_start_timestamp,
       TIMESTAMP '2024-01-31 18:00:00' AS ingestion_timestamp, DATE '2024-01-31' AS processing_date
FROM delivered_chats
