SELECT company_id, date_trunc('month', day)::DATE AS month, channel,
    count(*) FILTER (value > 0) AS active_days,
    sum(value)::BIGINT AS conversations,
    first(day ORDER BY value DESC, day) AS peak_day
FROM (SELECT company_id, day, channel, sum(n) AS value FROM counter GROUP BY ALL)
WHERE company_id IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
HAVING active_days > 0
