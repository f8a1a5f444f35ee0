WITH mention(table_name, company_id) AS (
    SELECT DISTINCT 'companies', company_id FROM companies
    UNION ALL SELECT 'reservations', company_id FROM reservations
    UNION ALL SELECT 'daily_indicators', company_id FROM daily_indicators
    UNION ALL SELECT 'contracts', company_id FROM contracts
    UNION ALL SELECT 'attendance_conversations', company_id FROM attendance_conversations
),
spelled AS (
    SELECT table_name, company_id, count(*) AS row_count,
        trim(regexp_replace(
            translate(company_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[ \t\r\n]+', ' ', 'g'), ' ') AS plain
    FROM mention
    GROUP BY table_name, company_id
)
SELECT orphan.table_name, orphan.company_id, min(known.company_id) AS proposed_id, orphan.row_count
FROM spelled AS orphan JOIN spelled AS known USING (plain)
WHERE known.table_name = 'companies' AND orphan.company_id NOT IN (SELECT company_id FROM companies)
GROUP BY orphan.table_name, orphan.company_id, orphan.row_count
HAVING count(*) = 1
