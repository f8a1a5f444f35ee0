WITH gone AS (
    SELECT company_id, max(churned_at)::DATE AS last_churn_day
    FROM contracts
    GROUP BY company_id
    HAVING count(churned_at) = count(*)
),
active AS (
    SELECT company_id, day, sum(n) AS n FROM channel_counter GROUP BY ALL HAVING sum(n) > 0
)
SELECT company_id, last_churn_day, count(*) AS active_days, sum(n)::BIGINT AS conversations,
    sum(if(day > last_churn_day + 30, n, 0))::BIGINT AS conversations_after_notice,
    max(day) AS last_active_day
FROM gone JOIN active USING (company_id)
WHERE day BETWEEN last_churn_day + 1 AND '2025-05-31'
GROUP BY company_id, last_churn_day
