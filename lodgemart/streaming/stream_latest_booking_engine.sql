SELECT company_id,
    first(booking_engine
        ORDER BY reservation_date DESC NULLS LAST, reservation_id DESC,
            booking_engine DESC NULLS LAST) AS booking_engine,
    max(reservation_date) AS last_reservation_date,
    count(id_pixel_event) > 0 AS has_pixel,
    count(*) AS sales
FROM sale
WHERE company_id IS NOT NULL
GROUP BY company_id
