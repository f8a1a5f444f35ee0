WITH earning AS (
    SELECT month, revenue AS amount,
        row_number() OVER (PARTITION BY month ORDER BY revenue DESC)
            <= ceil(count(*) OVER (PARTITION BY month) / 10) AS in_top_tenth
    FROM monthly_sale
    WHERE revenue > 0
),
spread AS (
    SELECT month, sum(abs(one.amount - other.amount)) AS differences
    FROM earning AS one JOIN earning AS other USING (month)
    GROUP BY month
)
SELECT month, count(*) AS companies, sum(amount) AS revenue, median(amount) AS median_revenue,
    sum(amount) FILTER (in_top_tenth) / sum(amount) AS top_decile_share,
    any_value(differences) / (2 * count(*) * sum(amount)) AS gini
FROM earning JOIN spread USING (month)
GROUP BY month
