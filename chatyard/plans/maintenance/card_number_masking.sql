-- A body is cut into runs of digits and the text between them, and put together again.
SELECT id, chat_date, ingestion_timestamp, list_transform(messages, lambda message:
    CASE WHEN message IS NOT NULL THEN struct_pack(
        type := message.type, nickname := message.nickname, timestamp := message.timestamp,
        body := coalesce(array_to_string(list_transform(
            regexp_extract_all(message.body, '[0-9](?:[ -]?[0-9])*|[^0-9]+'),
            lambda piece: if({is_card_number piece}, regexp_replace(piece, '[0-9]', '*', 'g'), piece)
        ), ''), message.body))
    END) AS messages
FROM table_chats
