-- Every delivery with the derived columns.
SELECT * REPLACE (timezone('UTC', fetched_at) AS fetched_at), len(messages)::INTEGER AS message_count,
       {start_of startDate} AS chat_start_timestamp, chat_start_timestamp::DATE AS chat_date
FROM chat_records
