SELECT id, appId, accountId, NULL::VARCHAR AS ip, NULL::VARCHAR AS visitorPhone, department, rating,
       tags, message_count, chat_start_timestamp, chat_date, ingestion_timestamp
FROM drifted_rows
