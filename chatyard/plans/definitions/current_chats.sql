-- The newest delivery of every chat.
SELECT * FROM delivered_chats WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1
