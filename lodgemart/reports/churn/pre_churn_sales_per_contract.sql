SELECT id AS contract_id, contracts.company_id, churned_at,
    count(price) FILTER (reservation_date >= churned_at - INTERVAL 90 DAY) AS sales_last,
    sum(if(reservation_date >= churned_at - INTERVAL 90 DAY, price, 0)) AS revenue_last,
    count(price) FILTER (reservation_date < churned_at - INTERVAL 90 DAY) AS sales_prior,
    sum(if(reservation_date < churned_at - INTERVAL 90 DAY, price, 0)) AS revenue_prior
FROM contracts
LEFT JOIN sale ON sale.company_id = contracts.company_id
    AND reservation_date >= churned_at - INTERVAL 180 DAY AND reservation_date < churned_at
WHERE churned_at IS NOT NULL
GROUP BY ALL
