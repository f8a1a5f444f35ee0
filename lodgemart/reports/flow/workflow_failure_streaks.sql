WITH run AS (
    SELECT * FROM flow_events
    WHERE kind = 'schedule' AND id_organization IS NOT NULL AND created_at IS NOT NULL
),
failure AS (
    SELECT id_organization, created_at, (
        SELECT min(created_at)
        FROM run AS later
        WHERE id_organization = run.id_organization AND status = 'finished'
            AND created_at >= run.created_at
    ) AS recovered_at
    FROM run
    WHERE status = 'failed'
)
SELECT id_organization, min(created_at) AS first_failure_at, max(created_at) AS last_failure_at,
    count(*) AS failures, recovered_at
FROM failure
WHERE created_at IS DISTINCT FROM recovered_at
GROUP BY id_organization, recovered_at
HAVING failures >= 3
