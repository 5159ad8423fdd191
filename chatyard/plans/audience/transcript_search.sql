SELECT id, agentId, count(*)::INTEGER AS matching_messages, min(position) AS first_position,
       arg_min(message.body, position) AS first_body
FROM (SELECT *, regexp_split_to_array(lower(message.body), '[^\pL\p{Nd}]') AS words FROM current_messages)
WHERE list_has_any(words, ['refund', 'deposit'])
GROUP BY id, agentId HAVING bool_or('refund' IN words) AND bool_or('deposit' IN words)
