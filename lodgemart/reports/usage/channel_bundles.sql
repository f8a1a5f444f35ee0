WITH RECURSIVE uses AS (
    SELECT DISTINCT company_id, channel FROM channel_counter WHERE n > 0
),
subset(company_id, channels) AS (
    SELECT company_id, [channel] FROM uses
    UNION ALL
    SELECT company_id, channels || [channel]
    FROM subset JOIN uses USING (company_id)
    WHERE channel > channels[-1]
),
set_users AS (
    SELECT channels, count(*) AS users FROM subset GROUP BY ALL
),
rule AS (
    SELECT channels, channel, count(*) AS companies,
        (SELECT count(DISTINCT company_id) FROM uses) AS everyone
    FROM subset JOIN uses USING (company_id)
    WHERE NOT list_contains(channels, channel)
    GROUP BY channels, channel
)
SELECT array_to_string(rule.channels, '+') AS bundle, channel, companies,
    companies / base.users AS confidence,
    confidence * everyone / further.users AS lift
FROM rule
JOIN set_users AS base ON base.channels = rule.channels
JOIN set_users AS further ON further.channels = [channel]
WHERE 20 * companies >= everyone AND 2 * companies >= base.users
