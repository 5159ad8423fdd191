-- The chats of the accepted responses, as a load at the time of the extracts would store them.
SELECT *, len(messages)::INTEGER AS message_count, {start_of startDate} AS chat_start_timestamp,
       chat_start_timestamp::DATE AS chat_date, TIMESTAMP '2024-01-31 18:00:00' AS ingestion_timestamp
FROM (
    SELECT * EXCLUDE (chats), generate_subscripts(chats, 1)::INTEGER AS position,
           unnest(chats, max_depth := 2)
    FROM (
        SELECT response_id, pulled_at, date_from, date_to, is_latest, json_transform(page -> 'chats', '[{
            "id": "VARCHAR", "appId": "VARCHAR", "accountId": "VARCHAR", "referrer": "VARCHAR",
            "startDate": "VARCHAR", "userAgent": "VARCHAR", "ip": "VARCHAR", "page": "VARCHAR",
            "visitorId": "VARCHAR", "visitorName": "VARCHAR", "visitorPhone": "VARCHAR",
            "visitorEmail": "VARCHAR", "agentName": "VARCHAR", "agentId": "VARCHAR",
            "duration": "INTEGER", "visits": "INTEGER", "messages": [{
                "type": "VARCHAR", "nickname": "VARCHAR", "timestamp": "BIGINT", "body": "VARCHAR"}]
        }]') AS chats
        FROM judged_responses WHERE verdict = 'accepted'))
