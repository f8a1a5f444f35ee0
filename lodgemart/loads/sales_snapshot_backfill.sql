SELECT snapshot_date, company_id, count(*) AS total_sales,
    count(*) FILTER (snapshot_date - day <= 30) AS sales_30d,
    sum(if(snapshot_date - day <= 30, price, 0)) AS revenue_30d,
    count(*) FILTER (snapshot_date - day <= 90) AS sales_90d,
    sum(if(snapshot_date - day <= 90, price, 0)) AS revenue_90d
FROM sale
JOIN (
    SELECT last_day(DATE '2024-01-01' + to_months(step::INTEGER)) AS snapshot_date
    FROM range(17) AS steps(step)
) ON created_at IS NULL OR created_at::DATE <= snapshot_date
WHERE company_id IS NOT NULL
GROUP BY ALL
