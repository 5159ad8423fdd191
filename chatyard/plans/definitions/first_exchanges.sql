-- Those of them that have a question, with its time and that of the reply.
SELECT id, appId, visitorId, agentId, chat_start_timestamp, {desk_state chat_start_timestamp} AS state,
       asked_ms, (SELECT min(message.timestamp) FROM current_messages AS later
                  WHERE later.id = chat.id AND message.type = 'agent' AND message.timestamp >= asked_ms
                 ) AS replied_ms
FROM current_chats AS chat JOIN (
    SELECT id, min(message.timestamp) AS asked_ms FROM current_messages
    WHERE message.type = 'visitor' AND message.timestamp >= epoch_ms(chat_start_timestamp)
    GROUP BY id) USING (id)
