WITH customer_then AS (
    SELECT company_id, count(*) FILTER (churned_at < '2025-05-30') > 0 AS left_soon
    FROM contracts
    GROUP BY ALL
    HAVING count(*) FILTER (churned_at < '2025-03-01') = 0
),
use_then AS (
    SELECT company_id, channel, sum(n) > 0 AS used
    FROM counter
    WHERE DATE '2025-03-01' - day BETWEEN 1 AND 90
    GROUP BY ALL
)
SELECT channel, used, count(*) AS companies, count(*) FILTER (left_soon) AS churned,
    avg(left_soon::INTEGER) AS churn_rate
FROM use_then JOIN customer_then USING (company_id)
GROUP BY ALL
