WITH pair AS (
    SELECT daily_indicators.*,
        sum(count_human) OVER (PARTITION BY company_id, grouped_date) > 0 AS served
    FROM contracts
    JOIN daily_indicators USING (company_id)
    WHERE churned_at > grouped_date AND churned_at <= grouped_date + 90
),
profile AS (
    SELECT company_id,
        sum(count_site)::BIGINT AS count_chatweb,
        sum(count_whatsapp)::BIGINT AS count_whatsapp,
        ifnull(sum(count_site), 0) > 0 AS active_chatweb,
        ifnull(sum(count_whatsapp), 0) > 0 AS active_whatsapp,
        ifnull(sum(count_instagram), 0) > 0 AS active_instagram,
        ifnull(sum(count_facebook), 0) > 0 AS active_facebook,
        ifnull(sum(count_email), 0) > 0 AS active_email,
        ifnull(sum(count_voice), 0) > 0 AS active_voice,
        ifnull(sum(count_booking), 0) > 0 AS active_booking,
        ifnull(sum(count_expedia), 0) > 0 AS active_expedia,
        ifnull(sum(count_tiktok), 0) > 0 AS active_tiktok,
        count(DISTINCT grouped_date) FILTER (served) AS has_human_attendance_days
    FROM pair
    GROUP BY company_id
)
SELECT contracts.company_id, churned_at AS churn_requested_at, profile.* EXCLUDE (company_id)
FROM contracts
LEFT JOIN profile ON profile.company_id = contracts.company_id
WHERE churned_at IS NOT NULL
