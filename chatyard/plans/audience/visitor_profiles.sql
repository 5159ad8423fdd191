SELECT visitorId, count(*) AS chats, count(DISTINCT appId) AS apps,
       min(chat_start_timestamp) AS first_start, max(chat_start_timestamp) AS last_start,
       max(visits) AS max_visits, sum(message_count)::BIGINT AS total_messages,
       arg_max(visitorName, place) FILTER (replace(visitorName, ' ', '') <> '') AS latest_name,
       arg_max(visitorEmail, place) FILTER (replace(visitorEmail, ' ', '') <> '') AS latest_email,
       arg_max(visitorPhone, place) FILTER (replace(visitorPhone, ' ', '') <> '') AS latest_phone
FROM (
    SELECT *, row_number() OVER (ORDER BY chat_start_timestamp NULLS FIRST, id) AS place
    FROM current_chats WHERE visitorId <> '')
GROUP BY visitorId
