WITH missing AS (
    SELECT chat_date, chat_date - (row_number() OVER (ORDER BY chat_date))::INTEGER AS run
    FROM (SELECT range::DATE AS chat_date FROM range(DATE '2023-01-01', DATE '2024-01-31', INTERVAL 1 DAY))
    ANTI JOIN table_chats USING (chat_date))
SELECT min(chat_date) AS date_from, max(chat_date) AS date_to,
       count(DISTINCT chat_date)::INTEGER AS days, count(id) AS source_chats
FROM missing LEFT JOIN current_chats USING (chat_date) GROUP BY run
