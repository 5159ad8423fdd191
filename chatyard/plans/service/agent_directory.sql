SELECT agentId, first(name ORDER BY name IS NULL, uses DESC, name) AS agent_name,
       count(DISTINCT name) AS spellings, count(*) AS chats,
       min(chat_start_timestamp) AS first_start, max(chat_start_timestamp) AS last_start
FROM (
    SELECT *, nullif(trim(agentName, ' '), '') AS name,
           count(*) OVER (PARTITION BY agentId, name) AS uses
    FROM current_chats WHERE agentId <> '')
GROUP BY agentId
