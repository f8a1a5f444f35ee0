SELECT company_id, selling.day,
    count(*) FILTER (sale.day = selling.day) AS sales,
    count(*) FILTER (sale.day >= selling.day - 30) AS sales_30d,
    sum(price) FILTER (sale.day >= selling.day - 30) AS revenue_30d,
    count(*) AS sales_90d,
    sum(price) AS revenue_90d
FROM (SELECT DISTINCT company_id, day FROM sale) AS selling
JOIN sale USING (company_id)
WHERE sale.day BETWEEN selling.day - 90 AND selling.day
GROUP BY ALL
