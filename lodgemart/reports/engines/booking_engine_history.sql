WITH daily_engine AS (
    SELECT DISTINCT ON (company_id, day) company_id, day, booking_engine
    FROM priced
    WHERE company_id IS NOT NULL AND day IS NOT NULL AND booking_engine IS NOT NULL
    GROUP BY company_id, day, booking_engine
    ORDER BY count(DISTINCT reservation_id) DESC, booking_engine
),
ending AS (
    SELECT *, (
        SELECT min(day) FROM daily_engine
        WHERE company_id = this.company_id AND day > this.day
            AND booking_engine <> this.booking_engine) AS valid_to
    FROM daily_engine AS this
)
SELECT company_id, min(day) AS valid_from, valid_to, booking_engine, count(*) AS active_days
FROM ending
GROUP BY ALL
