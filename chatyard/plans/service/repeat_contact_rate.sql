SELECT agent AS agentId, count(*) AS chats, count(*) FILTER (is_followed) AS followed_up,
       followed_up / chats AS repeat_rate
FROM (
    SELECT nullif(agentId, '') AS agent,
           lead(chat_start_timestamp) OVER (PARTITION BY visitorId ORDER BY chat_start_timestamp, id)
               <= chat_start_timestamp + INTERVAL 24 HOUR AS is_followed
    FROM current_chats WHERE chat_date IS NOT NULL AND visitorId <> '')
GROUP BY agent
