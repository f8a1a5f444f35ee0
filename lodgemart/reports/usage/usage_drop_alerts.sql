SELECT company_id,
    sum(if(day BETWEEN '2025-05-02' AND '2025-05-31', n, 0))::BIGINT AS recent_usage,
    sum(if(day BETWEEN '2025-02-01' AND '2025-05-01', n, 0))::BIGINT AS earlier_usage,
    3 * recent_usage / nullif(earlier_usage, 0) AS ratio
FROM channel_counter
WHERE company_id IN (SELECT company_id FROM contracts WHERE approved = 'true' AND churn = 'false')
GROUP BY company_id
HAVING earlier_usage >= 7 AND earlier_usage > 6 * recent_usage
