SELECT response_id, verdict,
       coalesce(CASE verdict WHEN 'accepted' THEN json_array_length(page, '$.chats') END, 0)::INTEGER
           AS chat_count,
       CASE verdict WHEN 'api_error' THEN coalesce(page ->> 'apiStatusMessage', 'Unknown error') END
           AS api_message
FROM judged_responses
