WITH named AS (
    SELECT company_id, json_extract_string(node, '$') AS ref,
        bool_or(json_extract_string(node, '$') IS NOT DISTINCT FROM contract_ref) AS is_first
    FROM company, unnest(
        json_extract(contract_list, '$[*].contractId')
        || json_extract(contract_list, '$.*.contractId')) AS entry(node)
    WHERE json_type(node) NOT IN ('NULL', 'OBJECT', 'ARRAY')
    GROUP BY ALL
),
numbered AS (
    SELECT *, if(regexp_full_match(ref, '[+-]?\d+'), try_cast(ref AS BIGINT), NULL) AS number
    FROM named
)
SELECT numbered.company_id, ref AS contract_ref,
    CASE
        WHEN number IS NULL THEN 'not_a_number'
        WHEN id IS NULL THEN 'missing'
        WHEN contracts.company_id = numbered.company_id THEN 'own'
        ELSE 'other'
    END AS state,
    is_first
FROM numbered
LEFT JOIN contracts ON id = number
