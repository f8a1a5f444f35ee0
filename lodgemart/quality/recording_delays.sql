WITH report AS (
    SELECT booking_engine, date_trunc('month', created_at)::DATE AS month,
        (created_at::DATE - day)::INTEGER AS delay
    FROM priced
)
SELECT booking_engine, month, count(*) AS reservations,
    count(*) FILTER (delay < 0) AS postdated,
    count(*) FILTER (delay > 0) AS late,
    quantile_disc(delay, 0.95) FILTER (delay >= 0) AS p95_days,
    quantile_disc(delay, 0.99) FILTER (delay >= 0) AS p99_days,
    max(delay) FILTER (delay >= 0) AS max_days
FROM report
WHERE delay IS NOT NULL
GROUP BY booking_engine, month
