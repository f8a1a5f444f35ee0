SELECT DISTINCT * FROM reservations
