SELECT id, visitorId, message_count, chat_start_timestamp, chat_date, pulled_at
FROM pulled_chats AS chat
WHERE chat_date BETWEEN date_from AND date_to AND NOT EXISTS (
    FROM (SELECT DISTINCT pulled_at, date_from, date_to FROM pulled_chats) AS later
    WHERE chat.chat_date BETWEEN later.date_from AND later.date_to
      AND (later.pulled_at, later.date_from, later.date_to) > (chat.pulled_at, chat.date_from, chat.date_to))
