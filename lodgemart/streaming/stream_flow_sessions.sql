WITH opening AS (
    SELECT DISTINCT id_organization, created_at AS session_start
    FROM flow_events
    QUALIFY (created_at - lag(created_at) OVER (PARTITION BY id_organization ORDER BY created_at)
        <= INTERVAL 30 MINUTE) IS NOT TRUE
)
SELECT opening.id_organization, session_start,
    max(created_at) AS session_end,
    count(*) AS events,
    count(*) FILTER (kind = 'schedule' AND status = 'finished') AS finished_runs,
    count(*) FILTER (kind = 'app_event' AND id_app_event = 5) AS messages_sent
FROM flow_events
ASOF JOIN opening
    ON opening.id_organization = flow_events.id_organization AND session_start <= created_at
GROUP BY ALL
