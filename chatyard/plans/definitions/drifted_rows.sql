-- The batch in the newer layout, as a load at the time of the extracts would store it.
SELECT *, len(messages)::INTEGER AS message_count, {start_of startDate} AS chat_start_timestamp,
       chat_start_timestamp::DATE AS chat_date, TIMESTAMP '2024-01-31 18:00:00' AS ingestion_timestamp
FROM drifted_chats
