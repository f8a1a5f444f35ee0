WITH link(child_table, key_column) AS (
    VALUES ('reservations', 'company_id'), ('daily_indicators', 'company_id'),
        ('contracts', 'company_id'), ('attendance_conversations', 'company_id'),
        ('attendance_conversations', 'attendance_id'), ('contracts', 'flow_contract_id'),
        ('flow_events', 'id_organization'), ('wallets', 'id_account')
),
child(child_table, key_column, key) AS (
    SELECT 'reservations', 'company_id', company_id FROM reservations
    UNION ALL SELECT 'daily_indicators', 'company_id', company_id FROM daily_indicators
    UNION ALL SELECT 'contracts', 'company_id', company_id FROM contracts
    UNION ALL SELECT 'attendance_conversations', 'company_id', company_id
        FROM attendance_conversations
    UNION ALL SELECT 'attendance_conversations', 'attendance_id', attendance_id::TEXT
        FROM attendance_conversations
    UNION ALL SELECT 'contracts', 'flow_contract_id', flow_contract_id::TEXT FROM contracts
    UNION ALL SELECT 'flow_events', 'id_organization', id_organization::TEXT FROM flow_events
    UNION ALL SELECT 'wallets', 'id_account', id_account::TEXT FROM wallets
),
parent(key_column, key) AS (
    SELECT 'company_id', company_id FROM companies
    UNION ALL SELECT 'attendance_id', attendance_id::TEXT FROM attendances
    UNION ALL SELECT 'flow_contract_id', flow_contract_id::TEXT FROM flow_contracts
    UNION ALL SELECT 'id_organization', id_organization::TEXT FROM organizations
    UNION ALL SELECT 'id_account', id_account::TEXT FROM credit_accounts
),
matched AS (
    SELECT *, (
        SELECT count(*) FROM parent
        WHERE parent.key_column = child.key_column AND parent.key = child.key) AS parents
    FROM child
)
SELECT child_table, key_column,
    count(parents) AS child_rows,
    count(parents) - count(key) AS null_keys,
    count(key) FILTER (parents = 0) AS orphan_rows,
    count(key) FILTER (parents > 1) AS multiplied_rows,
    ifnull(sum(parents), 0)::BIGINT AS joined_rows
FROM link
LEFT JOIN matched USING (child_table, key_column)
GROUP BY ALL
