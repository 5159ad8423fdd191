-- A row survives unless a later pull that had chats cleared its date.
WITH pulls AS (SELECT DISTINCT pulled_at, date_from, date_to FROM pulled_chats)
SELECT id, visitorId, agentId, startDate, duration, message_count, chat_start_timestamp, chat_date,
       ingestion_timestamp
FROM (
    FROM table_chats
    UNION ALL BY NAME SELECT * REPLACE (pulled_at AS ingestion_timestamp) FROM pulled_chats) AS chat
WHERE NOT EXISTS (
    FROM pulls AS later
    WHERE chat.chat_date BETWEEN later.date_from AND later.date_to
      AND (chat.pulled_at IS NULL OR (later.pulled_at, later.date_from, later.date_to)
                                     > (chat.pulled_at, chat.date_from, chat.date_to)))
