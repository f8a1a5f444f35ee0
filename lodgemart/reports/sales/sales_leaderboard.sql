WITH recent AS (
    SELECT known.company_id, count(price) AS sales_30d,
        round_even(100 * ifnull(sum(price), 0), 0) AS cents
    FROM (SELECT DISTINCT company_id FROM companies) AS known
    LEFT JOIN sale ON sale.company_id = known.company_id AND day >= '2025-05-01'
    GROUP BY ALL
)
SELECT company_id, row_number() OVER board AS position, sales_30d, cents / 100 AS revenue_30d,
    sum(cents) OVER board / nullif(sum(cents) OVER (), 0) AS cumulative_share
FROM recent
WINDOW board AS (ORDER BY cents DESC, sales_30d DESC, company_id)
