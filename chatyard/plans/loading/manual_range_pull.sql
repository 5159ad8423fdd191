SELECT chat_date, count(response_id) AS pulled_chats, count(*) AS table_chats,
       coalesce(sum(message_count) FILTER (response_id IS NOT NULL), 0)::BIGINT AS message_rows
FROM (
    SELECT * FROM pulled_chats WHERE is_latest AND date_from = '2024-01-01' AND date_to = '2024-01-31'
    UNION ALL BY NAME FROM table_chats)
GROUP BY chat_date
