SELECT {desk_time chat_start_timestamp}::DATE AS local_date, {desk_state chat_start_timestamp} AS state,
       count(*) AS chat_count, sum(message_count)::BIGINT AS total_messages,
       count(DISTINCT visitorId) AS unique_visitors,
       count(*) FILTER (coalesce(agentId, '') = '') AS without_agent
FROM current_chats WHERE chat_date IS NOT NULL GROUP BY 1, 2
