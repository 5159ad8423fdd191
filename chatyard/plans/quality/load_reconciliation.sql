SELECT id,
       CASE WHEN stored_rows = 0 THEN 'missing' WHEN NOT at_source THEN 'extra'
            WHEN NOT has_equal THEN 'stale' WHEN stored_rows > 1 THEN 'duplicated' END AS status,
       stored_rows, source_app
FROM (
    SELECT coalesce(chat.id, kept.id) AS id, count(kept.id) AS stored_rows,
           count(chat.id) > 0 AS at_source, max(chat.appId) AS source_app,
           bool_or({source_fields chat} IS NOT DISTINCT FROM {source_fields kept}) AS has_equal
    FROM current_chats AS chat FULL JOIN table_chats AS kept ON chat.id = kept.id GROUP BY 1)
WHERE id IS NOT NULL AND status IS NOT NULL
