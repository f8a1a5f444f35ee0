WITH cleaned AS (
    SELECT trim(regexp_replace(
            translate(business_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[ \t\r\n]+', ' ', 'g'), ' ') AS name,
        count(*) AS held
    FROM contracts
    WHERE name <> ''
    GROUP BY name
),
-- What stands before and after each code point of a name.
cut AS (
    SELECT name, left(name, place - 1) AS head, substr(name, place + 1) AS tail
    FROM cleaned, generate_series(1, length(name)) AS places(place)
),
pair(one, other) AS (
    SELECT this.name, that.name FROM cut AS this JOIN cut AS that USING (head, tail)
    UNION ALL
    SELECT name, head || tail FROM cut
)
SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.held AS contracts_a, b.held AS contracts_b
FROM pair
JOIN cleaned AS a ON a.name = least(one, other)
JOIN cleaned AS b ON b.name = greatest(one, other)
WHERE one <> other
