-- Every response with its verdict, and whether it belongs to the latest pull of its window.
SELECT response_id, timezone('UTC', pulled_at) AS pulled_at, date_from, date_to, page,
       pulled_at = max(pulled_at) OVER (PARTITION BY date_from, date_to) AS is_latest,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'request_failed'
            WHEN json_type(page) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN (page ->> 'apiStatus') IS DISTINCT FROM 'Success' THEN 'api_error'
            WHEN json_type(page, '$.chats') NOT IN ('ARRAY', 'NULL')
              OR NOT list_has_all(['OBJECT'], json_type(page, '$.chats[*]'))
              OR NOT list_has_all(['ARRAY', 'NULL'], json_type(page, '$.chats[*].messages'))
              OR NOT list_has_all(['OBJECT', 'NULL'], json_type(page, '$.chats[*].messages[*]'))
              OR len([n FOR n IN json_extract(page, '$.chats[*].duration')
                                 || json_extract(page, '$.chats[*].visits')
                      IF n::VARCHAR <> coalesce(try_cast(n AS INTEGER)::VARCHAR, 'null')]) > 0
              OR len([n FOR n IN json_extract(page, '$.chats[*].messages[*].timestamp')
                      IF n::VARCHAR <> coalesce(try_cast(n AS BIGINT)::VARCHAR, 'null')]) > 0
            THEN 'bad_types'
            ELSE 'accepted' END AS verdict
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS page FROM api_responses)
