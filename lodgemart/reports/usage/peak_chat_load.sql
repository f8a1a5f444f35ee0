WITH loaded AS (
    SELECT company_id, created_at,
        count(*) OVER (
            PARTITION BY company_id ORDER BY epoch_us(created_at)
            RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS chat_load
    FROM (
        SELECT DISTINCT attendance_id, company_id, created_at
        FROM attendance_conversations JOIN attendances USING (attendance_id)
        WHERE company_id IS NOT NULL AND created_at IS NOT NULL
    )
)
SELECT company_id, date_trunc('month', created_at)::DATE AS month, count(*) AS chats,
    first(created_at ORDER BY chat_load DESC, created_at) AS peak_start,
    max(chat_load) AS peak_chats
FROM loaded
GROUP BY company_id, month
