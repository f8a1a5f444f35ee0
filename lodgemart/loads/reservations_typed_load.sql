SELECT reservation_id, company_id, month, price AS price_brl,
    CASE
        WHEN NOT EXISTS (FROM companies WHERE company_id = priced.company_id) THEN 'unknown_company'
        WHEN day IS NULL THEN 'no_date'
        WHEN (price IS NULL) <> (total_price_brl IS NULL) THEN 'bad_price'
        WHEN (local_price IS NULL) <> (total_price IS NULL) THEN 'bad_price'
        ELSE 'loaded'
    END AS outcome
FROM priced
