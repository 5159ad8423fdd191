SELECT record_id, rule, id
FROM (
    SELECT record_id, id, unnest([
        CASE WHEN coalesce(id, '') = '' THEN 'no_id' END,
        CASE WHEN chat_start_timestamp IS NULL THEN 'no_start' END,
        CASE WHEN chat_start_timestamp > fetched_at THEN 'start_after_fetch' END,
        CASE WHEN duration < 0 THEN 'negative_duration' END,
        CASE WHEN visits < 0 THEN 'negative_visits' END,
        CASE WHEN coalesce(message_count, 0) = 0 THEN 'no_messages' END,
        CASE WHEN len([sent FOR sent IN times IF sent IS NULL]) > 0 THEN 'untimed_message' END,
        CASE WHEN len([sent FOR sent, place IN times IF sent < list_max(times[:place])]) > 0
             THEN 'messages_out_of_order' END]) AS rule
    FROM (SELECT DISTINCT ON (record_id) *, [m.timestamp FOR m IN messages] AS times FROM delivered_chats))
WHERE rule IS NOT NULL
