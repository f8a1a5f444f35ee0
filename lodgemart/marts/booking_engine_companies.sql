SELECT company_id, booking_engine,
    min(created_at) AS first_recorded_at,
    max(created_at) AS last_recorded_at,
    count(*) AS reservations,
    sum(local_price) AS amount,
    listings, enabled
FROM priced
JOIN (
    SELECT company_id, count(*) AS listings, bool_or(enabled) AS enabled FROM company GROUP BY ALL
) USING (company_id)
WHERE id_pixel_event IS NOT NULL AND NOT contains(company_id, '.')
GROUP BY ALL
