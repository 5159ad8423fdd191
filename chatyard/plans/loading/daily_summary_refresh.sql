WITH batch AS (
    SELECT * FROM pulled_chats WHERE is_latest AND date_from = '2024-01-01' AND date_to = '2024-01-31')
SELECT chat_date, count(*) AS chat_count, sum(message_count)::BIGINT AS total_messages,
       count(DISTINCT visitorId) AS unique_visitors
FROM (
    SELECT * FROM table_chats AS stored
    WHERE NOT EXISTS (FROM batch WHERE stored.chat_date BETWEEN date_from AND date_to)
    UNION ALL BY NAME FROM batch)
WHERE chat_date IS NOT NULL GROUP BY chat_date
