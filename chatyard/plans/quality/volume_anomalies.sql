WITH days AS (
    SELECT day AS chat_date, (SELECT count(*) FROM table_chats WHERE chat_date = day) AS chat_count
    FROM (SELECT range::DATE AS day FROM range(DATE '2023-01-01', DATE '2024-01-31', INTERVAL 1 DAY)))
SELECT day.chat_date, day.chat_count, median(earlier.chat_count::DOUBLE) AS baseline,
       CASE WHEN day.chat_count > 2 * baseline THEN 'high'
            WHEN day.chat_count < baseline / 2 THEN 'low' ELSE 'normal' END AS flag
FROM days AS day JOIN days AS earlier ON day.chat_date - earlier.chat_date IN (7, 14, 21, 28)
WHERE day.chat_date >= '2023-01-29' GROUP BY day.chat_date, day.chat_count
