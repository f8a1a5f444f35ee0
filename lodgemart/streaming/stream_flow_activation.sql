SELECT company_id, product, min(created_at) AS activated_at, max(created_at) AS last_used_at
FROM flow_use
WHERE company_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
