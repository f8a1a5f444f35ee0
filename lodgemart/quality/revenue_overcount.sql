WITH versioned AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY reservation_id
            ORDER BY created_at DESC NULLS LAST, total_price_brl DESC NULLS LAST,
                reservation_date DESC NULLS LAST) = 1 AS is_current
    FROM priced
)
SELECT month, count(*) AS sales, sum(price) AS revenue,
    count(*) FILTER (is_current) AS current_sales,
    sum(if(is_current, price, 0)) AS current_revenue,
    sum(if(is_current, 0, price)) AS excess_revenue
FROM versioned
WHERE price < 100000
GROUP BY month
