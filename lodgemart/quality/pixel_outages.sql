WITH booking AS (
    FROM priced WHERE day < '2025-06-01'
),
framed AS (
    SELECT company_id, day, reservation_id,
        (SELECT max(day) FROM booking
            WHERE company_id = this.company_id AND day <= this.day AND id_pixel_event IS NOT NULL)
            AS failed_after,
        (SELECT min(day) FROM booking
            WHERE company_id = this.company_id AND day > this.day AND id_pixel_event IS NOT NULL)
            AS recovered_on
    FROM booking AS this
)
SELECT company_id, min(day) AS first_day, max(day) AS last_day,
    count(DISTINCT reservation_id) AS reservations, recovered_on
FROM framed
WHERE failed_after < day
GROUP BY company_id, recovered_on
HAVING count(DISTINCT reservation_id) >= 5
