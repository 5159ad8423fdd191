SELECT id, appId, accountId, referrer, startDate, userAgent, ip, page, visitorId, visitorName,
       visitorPhone, visitorEmail, agentName, agentId, duration, visits, messages, ingestion_timestamp,
       ingestion_timestamp::DATE AS processing_date, message_count, chat_start_timestamp, chat_date
FROM pulled_chats WHERE is_latest AND date_from = '2023-01-01' AND date_to = '2024-01-30'
