WITH active AS (
    SELECT company_id, date_trunc('month', day)::DATE AS month,
        min(month) OVER (PARTITION BY company_id) AS cohort_month
    FROM channel_counter
    WHERE day <= '2025-05-31'
    GROUP BY company_id, month
    HAVING sum(n) > 0
)
SELECT cohort_month, age::INTEGER AS months_since,
    count(DISTINCT company_id) AS cohort_size,
    count(*) FILTER (date_diff('month', cohort_month, month) = age) AS active_companies,
    active_companies / cohort_size AS retention
FROM active, generate_series(0, date_diff('month', cohort_month, DATE '2025-05-01')) AS ages(age)
GROUP BY cohort_month, age
