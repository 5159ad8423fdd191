SELECT *, visitors / first(visitors) OVER (PARTITION BY cohort_month ORDER BY months_since)
          AS retained_share
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, chat_date)::INTEGER AS months_since,
           count(DISTINCT visitorId) AS visitors, count(*) AS chats
    FROM (
        SELECT *, date_trunc('month', min(chat_date) OVER (PARTITION BY visitorId))::DATE AS cohort_month
        FROM current_chats WHERE chat_date IS NOT NULL AND visitorId <> '')
    GROUP BY 1, 2)
