SELECT company_id, enabled,
    (SELECT count(*) FROM contracts WHERE company_id = known.company_id) AS contracts,
    (SELECT max(churned_at) FROM contracts WHERE company_id = known.company_id) AS last_churned_at,
    (SELECT ifnull(sum(n), 0)::BIGINT FROM channel_counter
        WHERE company_id = known.company_id AND day BETWEEN '2025-03-02' AND '2025-05-31')
        AS usage_90d,
    (SELECT count(DISTINCT attendance_id)
        FROM attendance_conversations JOIN attendances USING (attendance_id)
        WHERE company_id = known.company_id
            AND created_at::DATE BETWEEN '2025-03-02' AND '2025-05-31')
        AS attendances_90d,
    (SELECT count(*) FROM sale
        WHERE company_id = known.company_id AND day BETWEEN '2025-03-02' AND '2025-05-31')
        AS sales_90d,
    (SELECT ifnull(sum(price), 0) FROM sale
        WHERE company_id = known.company_id AND day BETWEEN '2025-03-02' AND '2025-05-31')
        AS revenue_90d
FROM (SELECT company_id, bool_or(enabled) AS enabled FROM company GROUP BY ALL) AS known
