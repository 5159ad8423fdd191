SELECT attempt_id, id AS chat_id, epoch_us(chat_start_timestamp) - epoch_us(pressed_at) AS delay_us
FROM contact_attempts AS press LEFT JOIN current_chats AS chat
  ON nullif(press.visitorId, '') = chat.visitorId
 AND epoch_us(chat_start_timestamp) BETWEEN epoch_us(pressed_at) AND epoch_us(pressed_at) + 1800000000
QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY chat_start_timestamp, id) = 1
