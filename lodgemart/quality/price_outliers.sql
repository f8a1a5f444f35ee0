WITH positive AS (
    SELECT DISTINCT company_id, reservation_id, price FROM priced WHERE price > 0
),
quartile AS (
    SELECT company_id,
        list(price ORDER BY price)[(count(*) + 3) // 4] AS q1,
        list(price ORDER BY price)[(3 * count(*) + 3) // 4] AS q3
    FROM positive
    GROUP BY company_id
    HAVING count(*) >= 20
)
SELECT company_id, reservation_id, price AS price_brl, q1, q3, price >= 100000 AS over_limit
FROM positive JOIN quartile USING (company_id)
WHERE price > q3 + 3 * (q3 - q1)
