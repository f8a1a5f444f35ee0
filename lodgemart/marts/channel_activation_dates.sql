SELECT seen.company_id,
    any_value(if(channel = 'site', day, NULL)) AS ia_activation_date,
    any_value(if(channel = 'whatsapp', day, NULL)) AS whatsapp_activation_date,
    any_value(if(channel = 'voice', day, NULL)) AS voip_phone_activation_date
FROM (SELECT DISTINCT company_id FROM daily_indicators) AS seen
LEFT JOIN seventh_conversation AS reached ON reached.company_id IS NOT DISTINCT FROM seen.company_id
GROUP BY ALL
