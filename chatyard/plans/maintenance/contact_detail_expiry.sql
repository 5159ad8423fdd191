SELECT id, visitorId, if(expired, NULL, visitorName) AS visitorName,
       if(expired, NULL, visitorEmail) AS visitorEmail,
       if(expired, NULL, visitorPhone) AS visitorPhone, if(expired, NULL, ip) AS ip,
       chat_date, ingestion_timestamp,
       array_to_string(
           [coalesce(if(NOT expired OR lower(m.type) IN ('agent', 'system'), m.nickname, NULL), '')
            FOR m IN messages], '|') AS nicknames
FROM (
    SELECT *, coalesce(chat_date, ingestion_timestamp::DATE) < '2023-01-31' AS expired
    FROM table_chats)
