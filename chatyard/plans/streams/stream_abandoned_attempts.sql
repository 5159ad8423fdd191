SELECT attempt_id, visitorId, pressed AS pressed_at, {desk_state pressed} AS state
FROM (
    SELECT DISTINCT attempt_id, visitorId, timezone('UTC', pressed_at) AS pressed
    FROM contact_attempts WHERE pressed_at IS NOT NULL AND visitorId <> '') AS press
WHERE NOT EXISTS (
    FROM delivered_chats AS chat
    WHERE chat.visitorId = press.visitorId
      AND chat_start_timestamp BETWEEN pressed AND pressed + INTERVAL 30 MINUTE)
