WITH RECURSIVE past AS (
    FROM monthly_engine WHERE month < '2025-06-01'
),
move AS (
    SELECT one.booking_engine, next.booking_engine AS destination,
        1 / count(*) OVER (PARTITION BY one.booking_engine) AS chance
    FROM past AS one
    JOIN past AS next ON next.company_id = one.company_id
        AND next.month = one.month + INTERVAL 1 MONTH
),
projected(booking_engine, months_ahead, share) AS (
    SELECT booking_engine, 0,
        count(*) FILTER (is_latest) / (SELECT count(DISTINCT company_id) FROM past)
    FROM (SELECT *, month = max(month) OVER (PARTITION BY company_id) AS is_latest FROM past)
    GROUP BY booking_engine
    UNION ALL
    SELECT part.engine, months_ahead + 1, sum(part.amount)
    FROM projected LEFT JOIN move USING (booking_engine),
        LATERAL (VALUES
            (booking_engine, 0),
            (ifnull(destination, booking_engine), share * ifnull(chance, 1))
        ) AS part(engine, amount)
    WHERE months_ahead < 12
    GROUP BY ALL
)
FROM projected
