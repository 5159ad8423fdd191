SELECT appId, (row_number() OVER (PARTITION BY appId ORDER BY count(*) DESC, page_url))::INTEGER AS page_rank,
       page_url, count(*) AS chat_count, count(DISTINCT visitorId) AS unique_visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY appId) AS app_share
FROM (SELECT appId, visitorId, regexp_extract(page, '^[^?#]*') AS page_url FROM current_chats)
WHERE page_url <> '' GROUP BY appId, page_url QUALIFY page_rank <= 10
