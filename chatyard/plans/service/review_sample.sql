SELECT *, population / least(population, 5) AS weight
FROM (
    SELECT agentId, date_trunc('month', chat_date)::DATE AS chat_month,
           (row_number() OVER (PARTITION BY agentId, chat_month ORDER BY sha256('review:' || id)))::INTEGER
               AS pick,
           id, count(*) OVER (PARTITION BY agentId, chat_month) AS population
    FROM current_chats WHERE chat_date IS NOT NULL AND agentId <> '')
WHERE pick <= 5
