WITH counted AS (
    SELECT company_id, date_trunc('month', day)::DATE AS month, sum(n)::BIGINT AS n
    FROM counter
    WHERE channel = 'human'
    GROUP BY ALL
),
recorded AS (
    SELECT company_id, date_trunc('month', created_at)::DATE AS month,
        count(DISTINCT attendance_id) AS chats
    FROM chat
    GROUP BY ALL
)
SELECT company_id, month, ifnull(n, 0) AS served, ifnull(chats, 0) AS attendances,
    ifnull(n, 0) - ifnull(chats, 0) AS difference
FROM counted FULL JOIN recorded USING (company_id, month)
WHERE company_id IS NOT NULL AND month IS NOT NULL AND (n <> 0 OR chats <> 0)
