SELECT attempt_id, state = 'online' AS is_online, state,
       CASE is_online WHEN true THEN 'live_chat' WHEN false THEN 'leave_message' END AS route,
       CASE is_online WHEN true THEN 'Start Live Chat' WHEN false THEN 'Leave a Message' END AS title,
       CASE is_online WHEN true THEN 'Chat Support Request' WHEN false THEN 'Support Message' END
           AS subject,
       CASE WHEN is_online THEN 'Connecting you to a live agent...'
            ELSE 'Our agents are currently offline'
                 || CASE state WHEN 'weekend' THEN ' during weekends' WHEN 'after_hours' THEN '' END
                 || '. You can leave a message and we''ll get back to you within 24 hours.'
            END AS notice
FROM (
    SELECT attempt_id, {desk_state pressed} AS state
    FROM (SELECT attempt_id, timezone('UTC', pressed_at) AS pressed FROM contact_attempts))
