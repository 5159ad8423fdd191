SELECT id, visitorId, agentId, startDate, duration, message_count, chat_start_timestamp, chat_date,
       ingestion_timestamp
FROM (
    FROM table_chats ANTI JOIN current_chats USING (id)
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2024-01-31 18:00:00' AS ingestion_timestamp FROM current_chats)
