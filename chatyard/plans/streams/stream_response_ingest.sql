SELECT response_id, position, id, visitorId, message_count, chat_start_timestamp, chat_date
FROM pulled_chats
