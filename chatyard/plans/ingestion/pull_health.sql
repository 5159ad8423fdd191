SELECT pulled_at, date_from, date_to, responses, rejected, count(position) AS chats,
       count(position) - count(chat_date) AS undated,
       count(*) FILTER (chat_date NOT BETWEEN date_from AND date_to) AS outside_window,
       count(id) - count(DISTINCT id) AS surplus_copies,
       CASE WHEN rejected = responses THEN 'failed' WHEN rejected > 0 THEN 'partial'
            WHEN chats = 0 THEN 'empty' ELSE 'complete' END AS outcome
FROM (
    SELECT pulled_at, date_from, date_to, count(*) AS responses,
           count(*) FILTER (verdict <> 'accepted') AS rejected
    FROM judged_responses GROUP BY ALL)
LEFT JOIN pulled_chats USING (pulled_at, date_from, date_to)
GROUP BY pulled_at, date_from, date_to, responses, rejected
