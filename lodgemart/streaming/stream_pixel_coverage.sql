SELECT booking_engine, created_at::DATE - back::INTEGER AS window_start,
    count(*) AS reservations,
    count(id_pixel_event) AS tracked,
    count(id_pixel_event) / count(*) AS coverage
FROM reservations, range(7) AS days(back)
WHERE created_at IS NOT NULL AND NOT contains(company_id, '.')
GROUP BY ALL
