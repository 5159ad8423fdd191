SELECT id, chat_date, agentName, count(entry)::INTEGER AS entries,
       coalesce(string_agg(entry, chr(10) ORDER BY position), '') AS transcript
FROM current_chats LEFT JOIN (
    SELECT id, position,
           concat('[', {millis_text message.timestamp}, '] ',
                  message.nickname, ': ', message.body) AS entry
    FROM current_messages WHERE message IS NOT NULL) USING (id)
GROUP BY id, chat_date, agentName
