SELECT from_nickname, to_nickname, count(*) AS handovers, count(DISTINCT id) AS chats
FROM (
    SELECT id, lag(message.nickname) OVER (PARTITION BY id ORDER BY position) AS from_nickname,
           message.nickname AS to_nickname
    FROM current_messages WHERE message.type = 'agent' AND message.nickname <> '')
WHERE from_nickname <> to_nickname GROUP BY ALL
