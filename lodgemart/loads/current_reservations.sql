SELECT DISTINCT ON (reservation_id)
    reservation_id, company_id, reservation_date, created_at, total_price_brl
FROM reservations
ORDER BY created_at DESC NULLS LAST, total_price_brl DESC NULLS LAST,
    reservation_date DESC NULLS LAST, company_id DESC NULLS LAST
