WITH arrival(table_name, day) AS (
    SELECT 'reservations', created_at::DATE FROM reservations
    UNION ALL SELECT 'daily_indicators', grouped_date FROM daily_indicators
    UNION ALL SELECT 'attendances', created_at::DATE FROM attendances
    UNION ALL SELECT 'flow_events', created_at::DATE FROM flow_events
),
expected AS (
    SELECT midnight::DATE AS day,
        unnest(['reservations', 'daily_indicators', 'attendances', 'flow_events']) AS table_name
    FROM generate_series(DATE '2024-01-01', DATE '2025-05-31', INTERVAL 1 DAY) AS days(midnight)
),
volume AS (
    SELECT table_name, day, count(arrival.day) AS row_count
    FROM expected LEFT JOIN arrival USING (table_name, day)
    GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT if(count(*) = 4, avg(row_count), NULL)
        FROM volume AS earlier
        WHERE table_name = volume.table_name AND volume.day - day IN (7, 14, 21, 28)
    ) AS usual_rows
    FROM volume
)
SELECT *,
    CASE WHEN row_count < usual_rows / 2 THEN 'low'
        WHEN row_count > usual_rows * 2 THEN 'high'
        WHEN usual_rows IS NOT NULL THEN 'normal' END AS state
FROM compared
