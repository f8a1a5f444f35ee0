WITH amount AS (
    SELECT company_id,
        sum(price) AS three_month_revenue,
        sum(if(day < '2025-03-02', -price, 0)) AS span_effect,
        sum(if(day >= '2025-03-02' AND price >= 100000, -price, 0)) AS limit_effect,
        sum(if(day >= '2025-03-02' AND price < 100000, price, 0)) AS once
    FROM priced
    WHERE price IS NOT NULL AND day >= '2025-02-28'
    GROUP BY company_id
),
listed AS (
    SELECT *, (SELECT count(*) FROM companies WHERE company_id = amount.company_id) AS listings
    FROM amount
)
SELECT * EXCLUDE (once, listings),
    listings * once - once AS listing_effect,
    listings * once AS report_revenue
FROM listed
