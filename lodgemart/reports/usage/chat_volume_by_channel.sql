SELECT company_id, date_trunc('month', created_at)::DATE AS month, channel,
    count(*) AS attendances,
    count(*) FILTER (channels > 1) AS multi_channel_attendances,
    min(created_at) AS first_at,
    max(created_at) AS last_at
FROM (SELECT *, count(*) OVER (PARTITION BY attendance_id, company_id) AS channels FROM chat)
WHERE company_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
