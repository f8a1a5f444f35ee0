WITH home AS (
    SELECT company_id, name AS country
    FROM contracts
    LEFT JOIN code_lists ON code_id = country_id AND kind = 'country'
    QUALIFY id = max(id) OVER (PARTITION BY company_id)
)
SELECT grouping(country, month, origin)::INTEGER AS level, country, month, origin,
    count(*) AS sales, sum(price) AS revenue, count(DISTINCT company_id) AS companies
FROM sale
LEFT JOIN home USING (company_id)
GROUP BY CUBE (country, month, origin)
HAVING count(*) > 0
