WITH lags AS (
    SELECT first_day - chat_date AS first_lag, last_day - chat_date AS last_lag
    FROM current_chats JOIN (
        SELECT id, min(fetched_at)::DATE AS first_day, max(fetched_at)::DATE AS last_day
        FROM delivered_chats GROUP BY id) USING (id)
    WHERE chat_date IS NOT NULL)
SELECT lag_days, (SELECT count(*) FROM lags WHERE first_lag = lag_days) AS first_arrivals,
       (SELECT count(*) FROM lags WHERE last_lag = lag_days) AS last_arrivals,
       (SELECT count(*) FROM lags WHERE last_lag <= lag_days) / (SELECT count(*) FROM lags)
           AS settled_share
FROM (SELECT first_lag::INTEGER AS lag_days FROM lags UNION SELECT last_lag::INTEGER FROM lags)
