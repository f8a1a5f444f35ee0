WITH monthly AS (
    SELECT id_organization, date_trunc('month', created_at)::DATE AS month,
        count(*) FILTER (kind = 'schedule') AS runs,
        count(*) FILTER (kind = 'schedule' AND status = 'finished') AS finished,
        count(*) FILTER (kind = 'app_event' AND id_app_event = 5) AS messages_sent,
        finished / nullif(runs, 0) AS finish_rate
    FROM flow_events
    WHERE id_organization IS NOT NULL AND created_at IS NOT NULL
    GROUP BY id_organization, month
)
SELECT monthly.*, previous.finish_rate AS previous_finish_rate
FROM monthly
LEFT JOIN monthly AS previous ON previous.id_organization = monthly.id_organization
    AND previous.month + INTERVAL 1 MONTH = monthly.month
