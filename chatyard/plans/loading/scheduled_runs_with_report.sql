-- A row survives unless a later run that had chats cleared its date.
WITH batches AS (
    SELECT * FROM pulled_chats
    WHERE is_latest AND date_from = date_to AND date_from BETWEEN '2024-01-19' AND '2024-01-30')
SELECT chat_date, count(*) AS chat_count, sum(message_count)::BIGINT AS total_messages,
       count(DISTINCT visitorId) AS unique_visitors
FROM (FROM table_chats UNION ALL BY NAME FROM batches) AS chat
WHERE chat_date >= '2024-01-24' AND NOT EXISTS (
    FROM batches AS later
    WHERE later.date_from = chat.chat_date AND (later.date_from > chat.date_from) IS NOT FALSE)
GROUP BY chat_date ORDER BY chat_date DESC
