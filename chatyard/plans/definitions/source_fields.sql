row($value.id, $value.appId, $value.accountId, $value.referrer, $value.startDate, $value.userAgent,
    $value.ip, $value.page, $value.visitorId, $value.visitorName, $value.visitorPhone,
    $value.visitorEmail, $value.agentName, $value.agentId, $value.duration, $value.visits,
    $value.messages)
