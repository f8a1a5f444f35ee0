WITH used AS (
    SELECT company_id, date_trunc('month', day)::DATE AS month, sum(n)::BIGINT AS conversations
    FROM channel_counter
    WHERE day IS NOT NULL
    GROUP BY ALL
    HAVING conversations >= 7
),
rate AS (
    SELECT company_id, month, country_id, conversations, ifnull(sold, 0) AS sales,
        sales / conversations AS conversion
    FROM used
    LEFT JOIN (SELECT company_id, month, count(*) AS sold FROM sale GROUP BY ALL)
        USING (company_id, month)
    LEFT JOIN (SELECT DISTINCT ON (company_id) * FROM contracts ORDER BY id DESC) USING (company_id)
)
SELECT *,
    count(*) OVER market AS peers,
    median(conversion) OVER market AS peer_median,
    (rank() OVER (market ORDER BY conversion) - 1) / count(*) OVER market AS percentile
FROM rate
WINDOW market AS (PARTITION BY month, country_id)
