SELECT chat_date, agentId, count(*) AS chat_count, count(DISTINCT visitorId) AS unique_visitors,
       sum(message_count)::BIGINT AS total_messages,
       avg(duration) FILTER (duration BETWEEN 1 AND 86400) AS mean_duration,
       (rank() OVER (PARTITION BY chat_date ORDER BY count(*) DESC))::INTEGER AS day_rank
FROM current_chats WHERE chat_date IS NOT NULL AND agentId <> '' GROUP BY chat_date, agentId
