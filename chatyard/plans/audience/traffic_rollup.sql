SELECT CASE grouping(accountId, appId, chat_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'app' WHEN 3 THEN 'account' ELSE 'total' END AS level,
       accountId, appId, chat_month, count(*) AS chat_count, sum(message_count)::BIGINT AS total_messages,
       count(DISTINCT visitorId) AS unique_visitors
FROM (SELECT *, date_trunc('month', chat_date)::DATE AS chat_month FROM current_chats)
GROUP BY ROLLUP (accountId, appId, chat_month) HAVING count(*) > 0
