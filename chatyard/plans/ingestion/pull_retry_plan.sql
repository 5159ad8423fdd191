WITH pulls AS (
    SELECT pulled_at, date_from, date_to, count(*) AS responses,
           count(*) FILTER (verdict <> 'accepted') AS rejected
    FROM judged_responses GROUP BY ALL),
days AS (
    SELECT day, pulled_at, rejected,
           CASE WHEN pulled_at IS NULL THEN 'never_pulled' WHEN rejected = responses THEN 'failed'
                WHEN rejected > 0 THEN 'partial' END AS reason
    FROM (SELECT range::DATE AS day
          FROM range(DATE '2023-01-01', DATE '2024-01-31', INTERVAL 1 DAY))
    LEFT JOIN pulls ON day BETWEEN date_from AND date_to
    QUALIFY row_number() OVER (
        PARTITION BY day ORDER BY pulled_at DESC, date_from DESC, date_to DESC) = 1)
SELECT reason, pulled_at, rejected, min(day) AS date_from, max(day) AS date_to,
       count(*)::INTEGER AS days
FROM (
    SELECT *, day - (row_number() OVER alike)::INTEGER AS run FROM days WHERE reason IS NOT NULL
    WINDOW alike AS (PARTITION BY reason, pulled_at, rejected ORDER BY day))
GROUP BY reason, pulled_at, rejected, run
