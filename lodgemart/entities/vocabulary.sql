WITH
-- Reservations with their days and months, and with prices as numbers.
priced AS (
    SELECT *,
        reservation_date::DATE AS day,
        date_trunc('month', reservation_date)::DATE AS month,
        if(user_id IS NULL, 'bot', 'human') AS origin,
        if(regexp_full_match(total_price_brl, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(total_price_brl AS DOUBLE)),
            try_cast(total_price_brl AS DOUBLE), NULL) AS price,
        if(regexp_full_match(total_price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(total_price AS DOUBLE)),
            try_cast(total_price AS DOUBLE), NULL) AS local_price
    FROM reservations
),
sale AS (
    SELECT * FROM priced WHERE price < 100000
),
monthly_sale AS (
    SELECT company_id, month, round_even(100 * sum(price), 0) / 100 AS revenue
    FROM sale
    WHERE company_id IS NOT NULL AND month IS NOT NULL
    GROUP BY company_id, month
),
-- One row per daily row and counter.
counter AS (
    SELECT company_id, grouped_date AS day, substr(name, 7) AS channel, coalesce(value, 0) AS n
    FROM daily_indicators
    UNPIVOT INCLUDE NULLS (value FOR name IN (
        count_site, count_whatsapp, count_voice, count_instagram, count_facebook, count_email,
        count_booking, count_expedia, count_tiktok, count_human))
),
channel_list AS (
    SELECT unnest(['site', 'whatsapp', 'voice', 'instagram', 'facebook', 'email', 'booking',
        'expedia', 'tiktok']) AS channel
),
channel_counter AS (
    SELECT * FROM counter WHERE channel <> 'human' AND company_id IS NOT NULL
),
-- The first day on which a counter's running total was at least seven.
seventh_conversation AS (
    SELECT company_id, channel, min(day) AS day, arg_min(so_far, day)::BIGINT AS so_far
    FROM (
        SELECT *, sum(n) OVER (PARTITION BY company_id, channel ORDER BY day) AS so_far
        FROM counter
        WHERE day IS NOT NULL AND channel IN ('site', 'whatsapp', 'voice')
    )
    WHERE so_far >= 7
    GROUP BY company_id, channel
),
chat AS (
    SELECT DISTINCT attendance_id, company_id, name AS channel, created_at
    FROM attendance_conversations
    JOIN attendances USING (attendance_id)
    JOIN code_lists ON code_id = contact_channel_id AND kind = 'channel' AND name IS NOT NULL
),
-- Each companies row with the scalars of its JSON documents.
company AS (
    SELECT company_id, contract_list,
        scalars[1] AS disabled,
        coalesce(scalars[1], 'false') = 'false' AS enabled,
        scalars[2] AS whatsapp_number,
        scalars[3] AS voip_number,
        coalesce(scalars[4], scalars[5]) AS contract_ref,
        if(regexp_full_match(contract_ref, '[+-]?\d+'), try_cast(contract_ref AS BIGINT), NULL)
            AS contract_id
    FROM (
        SELECT company_id,
            try_cast("json" AS JSON) AS setting,
            try_cast(company_contracts AS JSON) AS contract_list,
            [if(json_type(node) IN ('OBJECT', 'ARRAY'), NULL, json_extract_string(node, '$'))
                FOR node IN [
                    json_extract(setting, '$.disabled'),
                    json_extract(setting, '$.whatsAppNumberGupshup'),
                    json_extract(setting, '$.code7PhoneNumber'),
                    json_extract(contract_list, '$[0].contractId'),
                    json_extract(contract_list, '$."0".contractId')]] AS scalars
        FROM companies
    )
),
-- One row per element of an organization's list of companies.
listing AS (
    SELECT id_organization, status, monitored,
        coalesce(names[1], names[2], names[3], names[4]) AS organization_name,
        (place - 1)::INTEGER AS position,
        listed_id,
        replace(listed_id, '"', '') AS company_id
    FROM (
        SELECT id_organization, status,
            id_partner = 1 AND NOT contains(configuration, 'ignore-alerts') AS monitored,
            [if(json_type(node) IN ('OBJECT', 'ARRAY'), NULL, json_extract_string(node, '$'))
                FOR node IN json_extract(try_cast(name_i18n AS JSON),
                    ['$."pt-br"', '$."en-us"', '$."es-es"', '$."text"'])] AS names,
            [if(json_type(node) IN ('OBJECT', 'ARRAY'), NULL, json_extract_string(node, '$'))
                FOR node IN json_extract(try_cast(ids_external_partner AS JSON), '$[*]')] AS ids
        FROM organizations
    ), unnest(ids) WITH ORDINALITY AS element(listed_id, place)
),
-- Finished runs and sent messages, once for each company that their organization serves.
flow_use AS (
    SELECT company_id, if(kind = 'schedule', 'Flow', 'Flow - Envio WA') AS product, created_at
    FROM flow_events
    JOIN (SELECT DISTINCT id_organization, company_id FROM listing WHERE monitored)
        USING (id_organization)
    WHERE (kind = 'schedule' AND status = 'finished') OR (kind = 'app_event' AND id_app_event = 5)
),
-- The first day of each company on each product.
first_use AS (
    WITH account AS (
        SELECT id_account,
            json_extract(try_cast(external_ids AS JSON), '/0') AS node,
            if(json_type(node) IN ('OBJECT', 'ARRAY'), NULL, json_extract_string(node, '$'))
                AS company_id
        FROM credit_accounts
    ),
    product_use(company_id, product, used_at) AS (
        SELECT company_id, if(channel = 'chat_web', 'bot', 'WhatsApp'), created_at
        FROM chat
        WHERE channel IN ('chat_web', 'whatsapp')
        QUALIFY channel = 'whatsapp' OR count(*) OVER (PARTITION BY company_id, channel) >= 2
        UNION ALL
        SELECT company_id, 'Voip', day FROM counter WHERE channel = 'voice' AND n > 0
        UNION ALL
        FROM flow_use
        UNION ALL
        SELECT company_id, 'WhatsApp Credits', created_at
        FROM wallets JOIN account USING (id_account)
        WHERE id_wallet_type = 2 AND status = 'active'
    )
    SELECT company_id, product, min(used_at)::DATE AS day FROM product_use GROUP BY ALL
),
-- Each company's main booking engine of each month.
monthly_engine AS (
    SELECT company_id, month, booking_engine
    FROM priced
    WHERE company_id IS NOT NULL AND month IS NOT NULL AND booking_engine IS NOT NULL
    GROUP BY company_id, month, booking_engine
    QUALIFY row_number() OVER (
        PARTITION BY company_id, month
        ORDER BY count(DISTINCT reservation_id) DESC, booking_engine) = 1
),
-- Ordered pairs of known companies that share an organization or a tax number.
tie AS (
    WITH membership AS (
        SELECT company_id, 'organization ' || id_organization AS hub FROM listing
        UNION
        SELECT company_id, regexp_replace(cnpj, '[^0-9]', '', 'g') AS hub
        FROM contracts
        WHERE length(hub) = 14
    ),
    known AS (SELECT * FROM membership SEMI JOIN companies USING (company_id))
    SELECT DISTINCT one.company_id, other.company_id AS neighbour
    FROM known AS one JOIN known AS other USING (hub)
)
