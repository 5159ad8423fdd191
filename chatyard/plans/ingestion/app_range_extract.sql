SELECT record_id, id, visitorId, chat_start_timestamp, chat_date,
       {desk_time chat_start_timestamp}::DATE AS local_date
FROM delivered_chats WHERE appId = 'w-101' AND local_date BETWEEN '2023-03-01' AND '2024-01-30'
