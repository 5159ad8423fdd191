-- Every element of their message lists.
SELECT id, agentId, chat_start_timestamp, generate_subscripts(messages, 1)::INTEGER AS position,
       unnest(messages) AS message
FROM current_chats
