WITH spelling AS (
    SELECT booking_engine, count(*) AS reservations,
        trim(regexp_replace(
            translate(booking_engine, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[ \t\r\n]+', ' ', 'g'), ' ') AS name
    FROM reservations
    GROUP BY booking_engine
),
named AS (
    SELECT *,
        [name[:place - 1] || name[place + 1:] FOR place IN range(1, length(name) + 1)] AS shortened
    FROM spelling
    WHERE name <> ''
),
commoner AS (
    SELECT own.booking_engine, own.reservations,
        other.booking_engine AS proposed_engine, other.reservations AS uses
    FROM named AS own
    JOIN (
        SELECT DISTINCT ON (name) * FROM named ORDER BY reservations DESC, booking_engine DESC
    ) AS other
        ON list_contains(own.shortened, other.name) OR list_contains(other.shortened, own.name)
            OR list_bool_or([p[1] = p[2] FOR p IN list_zip(own.shortened, other.shortened)])
    WHERE other.reservations >= 3 * own.reservations
)
SELECT DISTINCT ON (booking_engine) booking_engine, proposed_engine, reservations
FROM commoner
WHERE proposed_engine NOT IN (SELECT booking_engine FROM commoner)
ORDER BY uses DESC, proposed_engine DESC
