WITH versions AS (
    SELECT company_id,
        nullif(count(*) FILTER (in_old), 0) AS old_count,
        nullif(count(*) FILTER (in_new), 0) AS new_count,
        sum(price) FILTER (in_old) AS old_total,
        sum(price) FILTER (in_new) AS new_total
    FROM (
        SELECT *,
            day >= '2025-02-24' AND (created_at >= '2025-05-25') IS NOT TRUE AS in_old,
            day >= '2025-02-28' AS in_new
        FROM priced
    )
    WHERE in_old OR in_new
    GROUP BY company_id
)
SELECT company_id,
    CASE WHEN old_count IS NULL THEN 'insert' WHEN new_count IS NULL THEN 'delete' ELSE 'update' END
        AS change,
    old_count, new_count, old_total, new_total
FROM versions
WHERE old_count IS DISTINCT FROM new_count
    OR ifnull(abs(old_total - new_total) > 0.005, old_total IS DISTINCT FROM new_total)
