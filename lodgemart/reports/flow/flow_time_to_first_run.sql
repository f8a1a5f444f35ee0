WITH waiting AS (
    SELECT pricing_plan_id, (
        SELECT min(created_at)::DATE FROM flow_use
        WHERE company_id = contracts.company_id AND product = 'Flow' AND created_at >= approved_at
    ) - approved_at::DATE AS wait
    FROM contracts JOIN flow_contracts USING (flow_contract_id)
    WHERE approved_at IS NOT NULL
)
SELECT pricing_plan_id, count(*) AS contracts, count(wait) AS started,
    list(wait::INTEGER ORDER BY wait NULLS LAST)[(started + 1) // 2] AS median_days,
    list(wait::INTEGER ORDER BY wait NULLS LAST)[(9 * started + 9) // 10] AS p90_days
FROM waiting
GROUP BY pricing_plan_id
