SELECT company_id, day, count(*) AS reservations,
    sum(price) FILTER (origin = 'human') AS human_revenue,
    sum(price) FILTER (origin = 'bot') AS bot_revenue
FROM priced
WHERE day IS NOT NULL
GROUP BY ALL
