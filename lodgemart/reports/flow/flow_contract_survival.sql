WITH subscription AS (
    SELECT pricing_plan_id,
        ifnull(churned_at < '2025-06-01', false) AS has_churned,
        if(has_churned, churned_at::DATE, DATE '2025-05-31') - approved_at::DATE AS age
    FROM flow_contracts
    WHERE approved_at < '2025-06-01' AND (churned_at < approved_at) IS NOT TRUE
),
step AS (
    SELECT pricing_plan_id, age::INTEGER AS age_days,
        (SELECT count(*) FROM subscription
            WHERE pricing_plan_id IS NOT DISTINCT FROM this.pricing_plan_id AND age >= this.age)
            AS at_risk,
        count(*) AS churned
    FROM subscription AS this
    WHERE has_churned
    GROUP BY pricing_plan_id, age
)
SELECT *,
    product(1 - churned / at_risk) OVER (PARTITION BY pricing_plan_id ORDER BY age_days) AS survival
FROM step
