WITH keys AS (
    SELECT response_id, pulled_at, 'chat' AS level, unnest(flatten(json_keys(page, '$.chats[*]'))) AS field
    FROM judged_responses WHERE verdict = 'accepted'
    UNION ALL
    SELECT response_id, pulled_at, 'message', unnest(flatten(json_keys(page, '$.chats[*].messages[*]')))
    FROM judged_responses WHERE verdict = 'accepted')
SELECT level, field, count(*) AS occurrences, count(DISTINCT response_id) AS responses,
       min(pulled_at) AS first_seen, max(pulled_at) AS last_seen
FROM keys
WHERE level = 'message' AND field NOT IN ('type', 'nickname', 'timestamp', 'body')
   OR level = 'chat' AND field NOT IN (
       'id', 'appId', 'accountId', 'referrer', 'startDate', 'userAgent', 'ip', 'page', 'visitorId',
       'visitorName', 'visitorPhone', 'visitorEmail', 'agentName', 'agentId', 'duration', 'visits',
       'messages')
GROUP BY level, field
