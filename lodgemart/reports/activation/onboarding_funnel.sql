WITH journey AS (
    SELECT began,
        min(day) - began AS to_book,
        min(day) FILTER (origin = 'bot' AND id_pixel_event IS NOT NULL) - began AS to_convert
    FROM (
        SELECT company_id AS starter, min(day) AS began
        FROM channel_counter
        WHERE n > 0 AND day IS NOT NULL
        GROUP BY ALL
    )
    LEFT JOIN priced ON company_id = starter AND day >= began AND day < '2025-06-01'
    GROUP BY starter, began
)
SELECT date_trunc('month', began)::DATE AS cohort_month,
    count(*) AS started, count(to_book) AS booked, count(to_convert) AS converted,
    median(to_book) AS median_days_to_book, median(to_convert) AS median_days_to_convert
FROM journey
GROUP BY ALL
