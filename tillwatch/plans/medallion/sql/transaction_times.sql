-- uses: received_transactions
-- Each readable time text of the transactions, with the UTC time that it means.
SELECT text,
       try_cast(part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00')
                || coalesce(nullif(part.seconds, ''), ':00') || coalesce(nullif(part.zone, ''), 'Z')
                AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS utc
FROM (
    SELECT text,
           regexp_extract(
               text,
               '^ *(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?)?)?'
                   || '(Z|[+-]\d\d(?::?\d\d)?)? *$',
               ['day', 'clock', 'seconds', 'zone']) AS part
    FROM (SELECT event_ts AS text FROM received_transactions
          UNION SELECT updated_at FROM received_transactions)
)
WHERE part.day <> ''
