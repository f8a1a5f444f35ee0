SELECT company_id,
    count(*) AS count_reservations,
    round_even(100 * sum(if(origin = 'human', price, NULL)), 0) / 100 AS total_human_brl_90_days,
    round_even(100 * sum(if(origin = 'bot', price, NULL)), 0) / 100 AS total_bot_brl_90_days,
    round_even(100 * sum(price), 0) / 100 AS total_brl_90_days
FROM priced
WHERE day >= DATE '2025-02-28'
GROUP BY ALL
