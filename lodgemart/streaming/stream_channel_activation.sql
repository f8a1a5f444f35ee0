SELECT company_id, channel, day AS activation_date, so_far AS total_at_activation
FROM seventh_conversation
WHERE company_id IS NOT NULL
