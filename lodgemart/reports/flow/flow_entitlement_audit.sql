WITH paid AS (
    SELECT company_id, count(*) AS live
    FROM contracts JOIN flow_contracts USING (flow_contract_id)
    WHERE [approved, churn, has_flow, ifnull(churned, 'false')] = ['true', 'false', 'true', 'false']
    GROUP BY ALL
),
used AS (
    SELECT company_id, count(*) AS runs
    FROM flow_use
    WHERE product = 'Flow' AND created_at::DATE BETWEEN '2025-03-02' AND '2025-05-31'
    GROUP BY ALL
)
SELECT company_id, ifnull(live, 0) AS live_contracts, ifnull(runs, 0) AS runs_90d,
    CASE WHEN runs IS NULL THEN 'unused' WHEN live IS NULL THEN 'unpaid' ELSE 'in_use' END AS state
FROM paid FULL JOIN used USING (company_id)
WHERE company_id IS NOT NULL
