SELECT id, visitorId, visitorEmail, chat_date, ingestion_timestamp
FROM table_chats AS chat
WHERE NOT EXISTS (
    FROM erasure_requests AS request
    WHERE request.visitorId = chat.visitorId AND chat.visitorId <> ''
       OR lower(trim(request.visitorEmail, ' ')) = lower(trim(chat.visitorEmail, ' '))
          AND contains(chat.visitorEmail, '@'))
