WITH daily_rate AS (
    SELECT company_id, day AS rate_day, sum(price) / sum(local_price) AS rate
    FROM priced
    WHERE price > 0 AND local_price > 0
    GROUP BY ALL
)
SELECT reservation_id, priced.company_id, day, local_price AS total_price, rate_day,
    local_price * rate AS estimated_brl
FROM priced
ASOF LEFT JOIN daily_rate ON daily_rate.company_id = priced.company_id AND rate_day <= day
WHERE priced.company_id IS NOT NULL AND day IS NOT NULL
    AND local_price IS NOT NULL AND price IS NULL
