SELECT id, record_id, fetched_at, visitorId, agentId, duration, message_count, chat_start_timestamp,
       chat_date
FROM current_chats
