WITH active AS (
    SELECT company_id, day FROM channel_counter WHERE day <= '2025-05-31'
    GROUP BY ALL
    HAVING sum(n) > 0
)
SELECT before.company_id,
    before.day + 1 AS gap_start,
    ifnull(after.day, DATE '2025-06-01') - 1 AS gap_end,
    (gap_end - gap_start + 1)::INTEGER AS days,
    after.day IS NOT NULL AS resumed
FROM active AS before
ASOF LEFT JOIN active AS after ON after.company_id = before.company_id AND after.day > before.day
WHERE days >= 30
