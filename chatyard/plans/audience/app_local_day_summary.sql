SELECT appId, timezone(zone, timezone('UTC', chat_start_timestamp))::DATE AS local_date,
       zone AS time_zone, count(*) AS chat_count, sum(message_count)::BIGINT AS total_messages,
       count(DISTINCT visitorId) AS unique_visitors
FROM (
    SELECT *, coalesce(time_zone, 'America/New_York') AS zone
    FROM current_chats LEFT JOIN (
        SELECT appId, time_zone FROM chat_apps
        WHERE time_zone IN (SELECT name FROM pg_timezone_names())) USING (appId))
WHERE chat_date IS NOT NULL GROUP BY 1, 2, 3
