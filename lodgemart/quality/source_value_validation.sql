WITH checked(table_name, column_name, value, valid) AS (
    SELECT 'reservations', 'total_price', total_price, local_price IS NOT NULL FROM priced
    UNION ALL
    SELECT 'reservations', 'total_price_brl', total_price_brl, price IS NOT NULL FROM priced
    UNION ALL
    SELECT 'companies', 'json', "json", json_type(try_cast("json" AS JSON)) = 'OBJECT'
    FROM companies
    UNION ALL
    SELECT 'companies', 'company_contracts', company_contracts,
        json_type(document) IN ('ARRAY', 'OBJECT')
        AND (ifnull(json_type(node), 'NULL') IN ('NULL', 'ARRAY', 'OBJECT')
            OR (regexp_full_match(ref, '[+-]?\d+') AND try_cast(ref AS BIGINT) IS NOT NULL))
    FROM (
        SELECT company_contracts,
            try_cast(company_contracts AS JSON) AS document,
            json_extract(document, '/0/contractId') AS node,
            json_extract_string(node, '$') AS ref
        FROM companies
    )
    UNION ALL
    SELECT 'organizations', 'name_i18n', name_i18n,
        json_type(try_cast(name_i18n AS JSON)) = 'OBJECT'
    FROM organizations
    UNION ALL
    SELECT 'organizations', 'ids_external_partner', ids_external_partner,
        json_type(try_cast(ids_external_partner AS JSON)) = 'ARRAY'
    FROM organizations
    UNION ALL
    SELECT 'credit_accounts', 'external_ids', external_ids,
        json_type(try_cast(external_ids AS JSON)) IN ('ARRAY', 'OBJECT')
    FROM credit_accounts
    UNION ALL
    SELECT 'contracts', flag, value, value IN ('true', 'false')
    FROM contracts UNPIVOT INCLUDE NULLS (value FOR flag IN (approved, churn, has_flow))
    UNION ALL
    SELECT 'flow_contracts', 'churned', churned, churned IN ('true', 'false') FROM flow_contracts
),
watched(table_name, column_name) AS (
    VALUES ('reservations', 'total_price'), ('reservations', 'total_price_brl'),
        ('companies', 'json'), ('companies', 'company_contracts'),
        ('organizations', 'name_i18n'), ('organizations', 'ids_external_partner'),
        ('credit_accounts', 'external_ids'),
        ('contracts', 'approved'), ('contracts', 'churn'), ('contracts', 'has_flow'),
        ('flow_contracts', 'churned')
)
SELECT table_name, column_name,
    count(checked.table_name) AS total_rows,
    count(checked.table_name) - count(value) AS null_rows,
    count(value) FILTER (valid IS NOT TRUE) AS bad_rows
FROM watched
LEFT JOIN checked USING (table_name, column_name)
GROUP BY ALL
