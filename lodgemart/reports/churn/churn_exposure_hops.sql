WITH RECURSIVE reached(company_id, hops, nearest_churned) USING KEY (company_id) AS (
    SELECT DISTINCT company_id, 0, company_id
    FROM contracts SEMI JOIN companies USING (company_id)
    WHERE churned_at IS NOT NULL
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_churned)
    FROM reached JOIN tie USING (company_id)
    WHERE neighbour NOT IN (SELECT company_id FROM recurring.reached)
    GROUP BY neighbour
)
FROM reached
