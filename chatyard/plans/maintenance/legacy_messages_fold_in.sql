WITH lists AS (
    SELECT chat_id AS id,
           list(struct_pack(type := message_type, nickname := sender_nickname,
                            "timestamp" := message_timestamp, body := message_body)
                ORDER BY message_timestamp NULLS LAST, message_type NULLS LAST,
                         sender_nickname NULLS LAST, message_body NULLS LAST) AS recovered
    FROM (SELECT DISTINCT * FROM legacy_messages) GROUP BY chat_id)
SELECT id, ingestion_timestamp, len(final)::INTEGER AS message_count, final AS messages
FROM (
    SELECT id, ingestion_timestamp,
           CASE WHEN message_count > 0 THEN messages ELSE coalesce(recovered, messages) END AS final
    FROM table_chats LEFT JOIN lists USING (id))
