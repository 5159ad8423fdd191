SELECT id, position, message_type, sender_nickname, sent_at,
       epoch_ms(sent_at) - lag(epoch_ms(sent_at)) OVER (PARTITION BY id ORDER BY position) AS gap_ms,
       {desk_state sent_at} AS state
FROM (
    SELECT id, position, message.type AS message_type, message.nickname AS sender_nickname,
           CASE WHEN message.timestamp BETWEEN epoch_ms(TIMESTAMP '1900-01-01')
                                           AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
                THEN epoch_ms(message.timestamp) END AS sent_at
    FROM current_messages)
