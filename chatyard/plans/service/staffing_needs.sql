-- The Erlang B recurrence from no slots up, until the service level is reached.
WITH RECURSIVE tried AS (
    SELECT date_trunc('hour', chat_start_timestamp) AS hour_start, count(*) AS chats,
           sum(duration) / 3600 AS offered_load, avg(duration) AS handling,
           0 AS slots, 1::DOUBLE AS blocking, 0::DOUBLE AS level
    FROM current_chats
    WHERE duration BETWEEN 1 AND 86400 AND {desk_state chat_start_timestamp} = 'online' GROUP BY 1
    UNION ALL
    SELECT hour_start, chats, offered_load, handling, n, b,
           CASE WHEN n <= offered_load THEN 0
                ELSE 1 - n * b / (n - offered_load * (1 - b)) * exp(-(n - offered_load) * 60 / handling) END
    FROM (SELECT *, slots + 1 AS n, offered_load * blocking / (n + offered_load * blocking) AS b
          FROM tried WHERE level < 0.8))
SELECT hour_start, chats, offered_load, slots AS slots_needed, level AS service_level
FROM tried WHERE level >= 0.8
