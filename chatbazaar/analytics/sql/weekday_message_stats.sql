SELECT
    d.weekday,
    d.weekday_name,
    count(m.id) AS total_messages,
    count(DISTINCT m.sender_id) AS unique_users,
    count(DISTINCT m.chat_id) AS unique_chats
FROM (
    VALUES (0, 'Mon'), (1, 'Tue'), (2, 'Wed'), (3, 'Thu'), (4, 'Fri'), (5, 'Sat'), (6, 'Sun')
) d (weekday, weekday_name)
LEFT JOIN ({{sources/visible_messages}}) m ON isodow(m.sent_utc) - 1 = d.weekday
GROUP BY ALL
