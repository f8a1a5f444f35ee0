SELECT reached.company_id, reached.day AS activation_date,
    count(*) FILTER (sale.day < reached.day) AS sales_before,
    sum(if(sale.day < reached.day, price, 0)) AS revenue_before,
    count(*) FILTER (sale.day >= reached.day) AS sales_after,
    sum(if(sale.day >= reached.day, price, 0)) AS revenue_after,
    if(revenue_before > 0.005, revenue_after / revenue_before, NULL) AS ratio,
    reached.day BETWEEN '2024-03-31' AND '2025-03-03' AS complete
FROM seventh_conversation AS reached
LEFT JOIN sale ON sale.company_id = reached.company_id
    AND sale.day BETWEEN reached.day - 90 AND reached.day + 89
WHERE channel = 'whatsapp' AND reached.company_id IS NOT NULL
GROUP BY reached.company_id, reached.day
