SELECT ifnull(booking_engine, 'Não identificado') AS motor_de_reservas,
    min(created_at) AS primeira_reserva,
    max(created_at) AS ultima_reserva,
    count(*) AS count_reservas,
    count(DISTINCT company_id) AS count_empresas,
    list_sort(list(DISTINCT company_id)) AS array_empresas,
    count(DISTINCT company_id) FILTER (enabled) AS count_empresas_ativas,
    round_even(100 * ifnull(sum(local_price), 0), 0) / 100 AS total_vendido
FROM priced
JOIN company USING (company_id)
WHERE id_pixel_event IS NOT NULL AND NOT contains(company_id, '.')
GROUP BY booking_engine
