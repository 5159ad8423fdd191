WITH RECURSIVE holders AS (
    SELECT visitorId, lower(trim(visitorEmail, ' ')) AS contact FROM chat_records
    WHERE visitorId <> '' AND contains(visitorEmail, '@')
    UNION
    SELECT visitorId, regexp_replace(visitorPhone, '[^0-9]', '', 'g') AS contact FROM chat_records
    WHERE visitorId <> '' AND length(contact) >= 7),
reached AS (
    SELECT DISTINCT visitorId, visitorId AS origin FROM chat_records WHERE visitorId <> ''
    UNION
    SELECT visitorId, origin
    FROM holders JOIN (SELECT DISTINCT contact, origin FROM reached JOIN holders USING (visitorId))
    USING (contact) WHERE origin < visitorId)
SELECT visitorId, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY visitorId
