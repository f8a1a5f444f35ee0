WITH funded AS (
    SELECT * FROM first_use WHERE product = 'WhatsApp Credits'
),
sent AS (
    SELECT company_id, count(*) AS messages
    FROM flow_use
    WHERE product = 'Flow - Envio WA' AND created_at::DATE BETWEEN '2025-03-02' AND '2025-05-31'
    GROUP BY company_id
)
SELECT company_id, product IS NOT NULL AS has_credits, day AS credits_since,
    ifnull(messages, 0) AS messages_90d,
    CASE WHEN messages IS NULL THEN 'unused' WHEN product IS NULL THEN 'unpaid' ELSE 'in_use' END
        AS state
FROM funded FULL JOIN sent USING (company_id)
WHERE company_id IS NOT NULL
