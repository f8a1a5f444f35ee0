SELECT day, company_id, count(*) AS sales, sum(price) AS revenue,
    if(day IN (SELECT day FROM sale WHERE created_at >= '2025-05-01'), 2, 1) AS load_number
FROM sale
WHERE day IS NOT NULL
GROUP BY day, company_id
