WITH scalars AS (
    SELECT COLUMNS(* EXCLUDE (record_id, fetched_at, messages))::VARCHAR FROM chat_records),
cells AS (
    SELECT *, true AS present FROM scalars UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*))))
SELECT field, count(present) AS row_count, count(present) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(DISTINCT value) AS distinct_count,
       (max(length(value)) FILTER (field NOT IN ('duration', 'visits')))::INTEGER AS max_length
FROM (SELECT column_name AS field FROM (DESCRIBE chat_records)) LEFT JOIN cells USING (field)
WHERE field NOT IN ('record_id', 'fetched_at', 'messages')
GROUP BY field
