WITH moments AS (
    SELECT {desk_time instant} AS clock, id, attempt_id
    FROM (
        SELECT chat_start_timestamp AS instant, id FROM current_chats
        UNION ALL BY NAME SELECT timezone('UTC', pressed_at) AS instant, attempt_id FROM contact_attempts))
SELECT weekday, local_hour, weekday <= 5 AND local_hour BETWEEN 9 AND 16 AS is_online,
       count(id) AS chats, count(DISTINCT attempt_id) AS attempts,
       count(id) / nullif(sum(count(id)) OVER (), 0) AS chat_share
FROM (SELECT (range // 24 + 1)::INTEGER AS weekday, (range % 24)::INTEGER AS local_hour FROM range(168))
LEFT JOIN moments ON isodow(clock) = weekday AND hour(clock) = local_hour
GROUP BY weekday, local_hour
