SELECT response_id, position, chat ->> 'id' AS id, chat ->> 'visitorId' AS visitorId,
       CASE json_type(chat, '$.messages')
            WHEN 'ARRAY' THEN json_array_length(chat, '$.messages')::INTEGER END AS message_count,
       {start_of startDate} AS chat_start_timestamp, chat_start_timestamp::DATE AS chat_date
FROM (
    SELECT response_id, generate_subscripts(chats, 1)::INTEGER AS position, unnest(chats) AS chat,
           chat ->> 'startDate' AS startDate
    FROM (SELECT *, json_extract(page, '$.chats[*]') AS chats FROM judged_responses)
    WHERE verdict = 'bad_types')
WHERE json_type(chat) = 'OBJECT'
  AND coalesce(json_type(chat, '$.messages'), 'NULL') IN ('ARRAY', 'NULL')
  AND list_has_all(['OBJECT', 'NULL'], json_type(chat, '$.messages[*]'))
  AND len([n FOR n IN [json_extract(chat, '$.duration'), json_extract(chat, '$.visits')]
           IF n::VARCHAR <> coalesce(try_cast(n AS INTEGER)::VARCHAR, 'null')]) = 0
  AND len([n FOR n IN json_extract(chat, '$.messages[*].timestamp')
           IF n::VARCHAR <> coalesce(try_cast(n AS BIGINT)::VARCHAR, 'null')]) = 0
