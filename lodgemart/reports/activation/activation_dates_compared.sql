WITH first_contact AS (
    SELECT company_id, replace(channel, 'chat_web', 'site') AS channel,
        min(created_at)::DATE AS first_use_date
    FROM chat
    GROUP BY company_id, chat.channel
    HAVING chat.channel = 'whatsapp' OR (chat.channel = 'chat_web' AND count(*) >= 2)
    UNION ALL
    SELECT company_id, channel, min(day) FROM counter WHERE channel = 'voice' AND n > 0 GROUP BY ALL
)
SELECT company_id, channel, day AS threshold_date, first_use_date,
    (day - first_use_date)::INTEGER AS lag_days
FROM seventh_conversation
FULL JOIN first_contact USING (company_id, channel)
WHERE company_id IS NOT NULL AND coalesce(day, first_use_date) IS NOT NULL
