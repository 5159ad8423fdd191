SELECT id, position, message.type AS message_type, agentId,
       len(list_filter(regexp_extract_all(message.body, '[0-9](?:[ -]?[0-9])*'),
                       lambda run: {is_card_number run}))::INTEGER AS card_numbers
FROM current_messages WHERE card_numbers > 0
