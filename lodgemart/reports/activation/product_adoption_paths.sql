WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY day, product) AS step
    FROM first_use
    WHERE company_id IS NOT NULL AND day IS NOT NULL
)
SELECT earlier.product AS from_product, later.product AS to_product, count(*) AS companies,
    median(later.day - earlier.day) AS median_days,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.product) AS share
FROM numbered AS later
LEFT JOIN numbered AS earlier
    ON earlier.company_id = later.company_id AND earlier.step = later.step - 1
GROUP BY earlier.product, later.product
