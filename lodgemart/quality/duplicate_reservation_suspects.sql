SELECT company_id, suspect.reservation_id,
    min(original.reservation_id) AS original_id,
    count(DISTINCT original.reservation_id) AS matches
FROM priced AS suspect
JOIN priced AS original USING (company_id, price)
WHERE price > 0
    AND original.reservation_id < suspect.reservation_id
    AND abs(epoch_us(original.reservation_date) - epoch_us(suspect.reservation_date)) <= 600000000
GROUP BY ALL
