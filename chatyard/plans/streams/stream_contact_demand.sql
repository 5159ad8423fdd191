SELECT appId, hour_start, {desk_state hour_start} AS state, attempts
FROM (
    SELECT appId, date_trunc('hour', timezone('UTC', pressed_at)) AS hour_start,
           count(DISTINCT attempt_id) AS attempts
    FROM contact_attempts WHERE pressed_at IS NOT NULL GROUP BY 1, 2)
