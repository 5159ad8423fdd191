SELECT id, count(*) AS copies, count(DISTINCT record_id) AS deliveries,
       count(DISTINCT {source_fields chat}) AS contents, count(DISTINCT chat_date) AS chat_dates,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM delivered_chats AS chat WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
