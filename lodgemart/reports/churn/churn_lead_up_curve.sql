WITH churned AS (
    SELECT company_id, min(churned_at)::DATE AS churn_day
    FROM contracts
    WHERE company_id IS NOT NULL AND churned_at IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT week::INTEGER AS weeks_before, channel FROM range(1, 14) AS weeks(week), channel_list
),
weekly AS (
    SELECT ceil((churn_day - day) / 7)::INTEGER AS weeks_before, channel, sum(n) AS n
    FROM channel_counter JOIN churned USING (company_id)
    GROUP BY company_id, weeks_before, channel
)
SELECT weeks_before, channel,
    ifnull(sum(n), 0)::BIGINT AS conversations,
    count(*) FILTER (n > 0) AS active_companies,
    ifnull(sum(n), 0) / (SELECT nullif(count(*), 0) FROM churned) AS mean_conversations
FROM grid
LEFT JOIN weekly USING (weeks_before, channel)
GROUP BY weeks_before, channel
