WITH RECURSIVE reach(company_id, other) AS (
    SELECT DISTINCT company_id, company_id FROM companies
    UNION
    SELECT reach.company_id, neighbour FROM reach JOIN tie ON tie.company_id = other
)
SELECT company_id, min(other) AS group_id, count(*) AS group_size
FROM reach
GROUP BY company_id
