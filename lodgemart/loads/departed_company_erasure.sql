WITH departed AS (
    SELECT company_id
    FROM contracts
    WHERE company_id IS NOT NULL
    GROUP BY company_id
    HAVING bool_and(ifnull(churned_at < '2025-03-02', false))
),
lost_chat AS (
    SELECT attendance_id
    FROM attendance_conversations
    GROUP BY attendance_id
    HAVING bool_and(ifnull(company_id IN (FROM departed), false))
),
lost_account AS (
    SELECT id_account
    FROM (SELECT *, json_extract(try_cast(external_ids AS JSON), '/0') AS node FROM credit_accounts)
    WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY')
        AND json_extract_string(node, '$') IN (FROM departed)
),
lost_organization AS (
    SELECT id_organization
    FROM listing
    WHERE company_id IS NOT NULL
    GROUP BY id_organization
    HAVING bool_and(company_id IN (FROM departed))
),
counted(table_name, rows_before, rows_erased) AS (
    SELECT 'companies', count(*), count(*) FILTER (company_id IN (FROM departed))
    FROM companies
    UNION ALL
    SELECT 'reservations', count(*), count(*) FILTER (company_id IN (FROM departed))
    FROM reservations
    UNION ALL
    SELECT 'daily_indicators', count(*), count(*) FILTER (company_id IN (FROM departed))
    FROM daily_indicators
    UNION ALL
    SELECT 'attendance_conversations', count(*), count(*) FILTER (company_id IN (FROM departed))
    FROM attendance_conversations
    UNION ALL
    SELECT 'attendances', count(*), count(*) FILTER (attendance_id IN (FROM lost_chat))
    FROM attendances
    UNION ALL
    SELECT 'credit_accounts', count(*), count(*) FILTER (id_account IN (FROM lost_account))
    FROM credit_accounts
    UNION ALL
    SELECT 'wallets', count(*), count(*) FILTER (id_account IN (FROM lost_account))
    FROM wallets
    UNION ALL
    SELECT 'organizations', count(*), count(*) FILTER (id_organization IN (FROM lost_organization))
    FROM organizations
    UNION ALL
    SELECT 'flow_events', count(*), count(*) FILTER (id_organization IN (FROM lost_organization))
    FROM flow_events
)
SELECT *, rows_before - rows_erased AS rows_kept FROM counted
