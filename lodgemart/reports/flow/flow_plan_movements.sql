WITH subscription AS (
    SELECT pricing_plan_id, approved_at AS starts,
        greatest(ifnull(churned_at, 'infinity'), approved_at) AS ends,
        date_trunc('month', min(approved_at) OVER (PARTITION BY pricing_plan_id)) AS launch
    FROM flow_contracts
    WHERE approved_at < '2025-06-01'
)
SELECT pricing_plan_id, first_day::DATE AS month,
    count(*) FILTER (starts < first_day AND ends >= first_day) AS opening,
    count(*) FILTER (date_trunc('month', starts) = first_day) AS added,
    count(*) FILTER (date_trunc('month', ends) = first_day) AS lost,
    opening + added - lost AS closing,
    count(*) FILTER (starts < first_day AND date_trunc('month', ends) = first_day)
        / nullif(opening, 0) AS churn_rate
FROM subscription,
    generate_series(launch, TIMESTAMP '2025-05-01', INTERVAL 1 MONTH) AS months(first_day)
GROUP BY pricing_plan_id, first_day
