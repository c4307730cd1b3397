-- Landed CSV lines with their trimmed fields; empty fields are null, and so is the list if the line cannot be split.
WITH split AS (
    SELECT record_id, feed, body,
           CASE WHEN regexp_full_match(body || ',', '(( *"([^"]|"")*" *| *([^ ",][^,]*)?),)*')
                THEN regexp_extract_all(body || ',', '( *"(?:[^"]|"")*" *| *(?:[^ ",][^,]*)?),', 1) END AS raw
    FROM landing_records WHERE feed NOT IN ('events', 'legacy', 'market_a')
), trimmed AS (
    SELECT record_id, feed, body,
           [nullif(CASE WHEN f LIKE '"%' THEN trim(replace(substr(f, 2, length(f) - 2), '""', '"'), ' ') ELSE f END, '')
            FOR f IN [trim(r, ' ') FOR r IN raw]] AS fields
    FROM split
)
SELECT *, CASE WHEN regexp_full_match(fields[-1], '-?\d{1,15}(\.\d{1,2})?')
               THEN try_cast(fields[-1] AS DECIMAL(18, 2)) END AS amount
FROM trimmed
