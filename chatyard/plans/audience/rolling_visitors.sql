SELECT day AS chat_date, count(*) FILTER (chat.chat_date = day) AS chat_count, count(*) AS window_chats,
       sum(message_count)::BIGINT AS window_messages, count(DISTINCT visitorId) AS window_visitors
FROM (SELECT DISTINCT chat_date AS day FROM current_chats)
JOIN current_chats AS chat ON chat.chat_date BETWEEN day - 7 AND day
GROUP BY day
