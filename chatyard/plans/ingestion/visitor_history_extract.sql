SELECT record_id, id, appId, agentName, chat_start_timestamp, messages
FROM delivered_chats WHERE visitorId = '7d00c0de51a7e001'
