WITH totals AS (
    SELECT booking_engine, month, company_id, count(*) AS sales,
        round_even(100 * sum(price), 0) / 100 AS revenue
    FROM sale
    WHERE company_id IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
)
SELECT booking_engine, month,
    row_number() OVER (
        PARTITION BY booking_engine, month ORDER BY revenue DESC, sales DESC, company_id
    )::INTEGER AS position,
    company_id, sales, revenue
FROM totals
QUALIFY position <= 5
