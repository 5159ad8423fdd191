-- The chat table before a job changes it.
SELECT * REPLACE (timezone('UTC', ingestion_timestamp) AS ingestion_timestamp),
       len(messages)::INTEGER AS message_count, {start_of startDate} AS chat_start_timestamp,
       chat_start_timestamp::DATE AS chat_date
FROM stored_chats
