WITH wider AS (
    SELECT pulled_chats.* REPLACE (TIMESTAMP '2024-01-31 17:00:00' AS ingestion_timestamp),
           judged_responses.page -> 'chats' -> (position - 1) -> 'messages' AS sent
    FROM pulled_chats JOIN judged_responses USING (response_id, date_from, date_to, is_latest)
    WHERE is_latest AND date_from = '2023-01-01' AND date_to = '2024-01-30')
SELECT id, visitorId, chat_date, ingestion_timestamp,
       [CASE WHEN m IS NOT NULL THEN struct_insert(
            m, seen := CASE json_extract(sent, '$[' || (n - 1) || '].seen')::VARCHAR
                       WHEN 'true' THEN true WHEN 'false' THEN false END) END
        FOR m, n IN messages] AS messages
FROM (
    FROM table_chats UNION ALL BY NAME FROM wider UNION ALL BY NAME
    FROM pulled_chats WHERE is_latest AND date_from = '2024-01-30' AND date_to = '2024-01-30')
