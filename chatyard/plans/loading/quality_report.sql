SELECT chat_date, count(*) AS chat_count, sum(message_count)::BIGINT AS total_messages,
       count(DISTINCT visitorId) AS unique_visitors, (SELECT count(*) FROM table_chats) AS total_records
FROM table_chats WHERE chat_date >= '2024-01-24' GROUP BY chat_date ORDER BY chat_date DESC
