WITH month_before AS (
    SELECT company_id, (month + INTERVAL 1 MONTH)::DATE AS month, revenue AS previous
    FROM monthly_sale
),
first_month AS (
    SELECT company_id, min(month) AS debut FROM monthly_sale GROUP BY ALL
)
SELECT month,
    CASE
        WHEN month = debut THEN 'new'
        WHEN previous IS NULL THEN 'returning'
        WHEN revenue IS NULL THEN 'lost'
        ELSE ['shrunk', 'flat', 'grown'][2 + sign(revenue - previous)]
    END AS movement,
    count(*) AS companies,
    ifnull(sum(previous), 0) AS previous_revenue,
    ifnull(sum(revenue), 0) AS revenue
FROM monthly_sale
FULL JOIN month_before USING (company_id, month)
JOIN first_month USING (company_id)
WHERE month <= '2025-05-01'
GROUP BY 1, 2
