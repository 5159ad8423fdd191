SELECT id, appId, visitorId, epoch_ms(asked_ms) AS asked_at
FROM first_exchanges
WHERE replied_ms IS NULL
  AND asked_ms < (SELECT epoch_us(max(fetched_at) - INTERVAL 24 HOUR) / 1000 FROM delivered_chats)
