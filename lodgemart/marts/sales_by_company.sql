SELECT company_id,
    count(id_pixel_event) > 0 AS tem_pixel,
    first(booking_engine ORDER BY reservation_date DESC NULLS LAST, booking_engine DESC NULLS LAST)
        AS booking_engine,
    count(price) AS total_vendas,
    round_even(100 * sum(price), 0) / 100 AS valor_total_vendas,
    count(*) FILTER (day >= DATE '2025-05-01') AS vendas_30d,
    round_even(100 * sum(if(day >= DATE '2025-05-01', price, 0)), 0) / 100 AS receita_30d,
    count(*) FILTER (day >= DATE '2025-03-02') AS vendas_90d,
    round_even(100 * sum(if(day >= DATE '2025-03-02', price, 0)), 0) / 100 AS receita_90d
FROM companies
LEFT JOIN sale USING (company_id)
GROUP BY company_id
