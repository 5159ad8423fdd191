SELECT id, appId, accountId, ip, visitorPhone, department, rating, tags, message_count,
       chat_start_timestamp, chat_date, ingestion_timestamp
FROM (FROM table_chats UNION ALL BY NAME FROM drifted_rows)
