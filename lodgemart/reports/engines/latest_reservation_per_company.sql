SELECT DISTINCT ON (company_id)
    company_id, reservation_id, reservation_date, booking_engine, price AS price_brl
FROM sale
ORDER BY reservation_date DESC NULLS LAST, reservation_id DESC, created_at DESC NULLS LAST,
    price DESC, booking_engine DESC NULLS LAST
