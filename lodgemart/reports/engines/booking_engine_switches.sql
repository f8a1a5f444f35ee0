SELECT earlier.booking_engine AS from_engine, later.booking_engine AS to_engine,
    count(*) AS switches,
    count(DISTINCT later.company_id) AS companies,
    max(later.month) AS last_month,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.booking_engine) AS share
FROM monthly_engine AS later
ASOF JOIN monthly_engine AS earlier
    ON earlier.company_id = later.company_id AND earlier.month < later.month
WHERE earlier.booking_engine <> later.booking_engine
GROUP BY earlier.booking_engine, later.booking_engine
