SELECT chat_date, count(*) AS chat_count, sum(message_count)::BIGINT AS total_messages,
       count(DISTINCT visitorId) AS unique_visitors
FROM current_chats WHERE chat_date IS NOT NULL GROUP BY chat_date
