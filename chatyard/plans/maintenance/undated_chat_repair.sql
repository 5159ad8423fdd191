SELECT id, startDate, ingestion_timestamp, start AS chat_start_timestamp, start::DATE AS chat_date,
       start IS DISTINCT FROM strict_start AS repaired
FROM (
    SELECT id, startDate, ingestion_timestamp, chat_start_timestamp AS strict_start,
           try_strptime(upper(startDate), '%Y-%m-%d %I:%M:%S %p') AS reading,
           coalesce(strict_start, CASE upper(startDate)
               WHEN strftime(reading, '%Y-%m-%d %I:%M:%S %p') THEN reading END) AS start
    FROM table_chats)
