SELECT question, count(*) AS chats_estimate
FROM (
    SELECT trim(regexp_replace(
               translate(message.body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[ \t\r\n]+', ' ', 'g'), ' ') AS question
    FROM current_messages WHERE message.type = 'visitor'
    QUALIFY position = min(position) OVER (PARTITION BY id))
WHERE question <> '' GROUP BY question QUALIFY count(*) >= 0.005 * sum(count(*)) OVER ()
