list_transform(
    [timezone('America/New_York', timezone('UTC', $value))],
    lambda clock: CASE WHEN isodow(clock) > 5 THEN 'weekend'
                       WHEN hour(clock) BETWEEN 9 AND 16 THEN 'online'
                       WHEN clock IS NOT NULL THEN 'after_hours' END)[1]
