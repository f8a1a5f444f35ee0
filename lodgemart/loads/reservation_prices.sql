SELECT reservation_id, company_id,
    round_even(100 * local_price, 0) / 100 AS total_price,
    round_even(100 * price, 0) / 100 AS total_price_brl
FROM priced
