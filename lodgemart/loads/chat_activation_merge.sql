SELECT company_id, if(channel = 'chat_web', 'bot', 'WhatsApp') AS product,
    min(created_at)::DATE AS activation_date, count(*) AS attendances
FROM chat
GROUP BY company_id, channel
HAVING channel = 'whatsapp' OR (channel = 'chat_web' AND count(*) >= 2)
