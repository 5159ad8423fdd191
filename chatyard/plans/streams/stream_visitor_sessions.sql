WITH presses AS (
    SELECT DISTINCT attempt_id, visitorId, timezone('UTC', pressed_at) AS pressed
    FROM contact_attempts WHERE pressed_at IS NOT NULL AND visitorId <> ''),
marked AS (
    SELECT *, pressed > lag(pressed) OVER (PARTITION BY visitorId ORDER BY pressed) + INTERVAL 30 MINUTE
              AS after_pause
    FROM presses)
SELECT visitorId, min(pressed) AS session_start, max(pressed) AS last_press, count(*) AS attempts
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY visitorId ORDER BY pressed) AS pauses
    FROM marked)
GROUP BY visitorId, pauses
