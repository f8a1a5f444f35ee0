SELECT DISTINCT ON (reservation_id, booking.company_id, reservation_date)
    reservation_id, booking.company_id, reservation_date, attendance_id, channel,
    chat.created_at AS chat_at
FROM reservations AS booking
LEFT JOIN chat ON chat.company_id = booking.company_id
    AND chat.created_at BETWEEN reservation_date - INTERVAL 24 HOUR AND reservation_date
ORDER BY chat_at DESC, attendance_id DESC, channel
