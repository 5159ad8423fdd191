SELECT response_id, position, id, appId, startDate, visitorId, visitorName, visitorPhone, duration,
       visits, messages
FROM pulled_chats
