SELECT this.company_id, this.grouped_date, so_far.*
FROM daily_indicators AS this, LATERAL (
    SELECT sum(count_site)::BIGINT AS cum_ia,
        sum(count_whatsapp)::BIGINT AS cum_whatsapp,
        sum(count_voice)::BIGINT AS cum_voip
    FROM daily_indicators
    WHERE company_id IS NOT DISTINCT FROM this.company_id
        AND ifnull(grouped_date, 'infinity') <= ifnull(this.grouped_date, 'infinity')
) AS so_far
