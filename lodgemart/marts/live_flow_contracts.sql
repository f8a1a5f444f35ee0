SELECT company_id, name AS flow_plan_name, approved_at AS flow_approved_at, churned,
    flow_contracts.churned_at
FROM contracts
JOIN flow_contracts USING (flow_contract_id)
JOIN code_lists ON code_id = pricing_plan_id AND kind = 'plan'
WHERE approved = 'true' AND churn = 'false' AND has_flow = 'true'
    AND ifnull(churned, 'false') = 'false'
