SELECT CASE WHEN coalesce(referrer, '') = '' THEN 'direct' WHEN hosts[1] IS NULL THEN 'unknown'
            WHEN hosts[1] = hosts[2] THEN 'internal' ELSE 'external' END AS channel,
       hosts[1] AS referrer_host, count(*) AS chat_count, count(DISTINCT visitorId) AS unique_visitors,
       count(*) FILTER (contains(visitorEmail, '@')) AS with_email
FROM (
    SELECT *, [regexp_replace(lower(nullif(regexp_extract(url, '^[A-Za-z]+://([^/?#:]*)', 1), '')),
                              '^www\.', '') FOR url IN [referrer, page]] AS hosts
    FROM current_chats)
GROUP BY 1, 2
