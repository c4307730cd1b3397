WITH steps AS (
    SELECT *, topic || '.' || status AS step, row_number() OVER w AS n,
           (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1e6 AS seconds
    FROM {{distinct_service}} WHERE trace_id IS NOT NULL
    WINDOW w AS (PARTITION BY trace_id ORDER BY event_time, event_id)
)
SELECT trace_id, list(step ORDER BY n) AS path, count(DISTINCT topic) AS topics,
       count(*) FILTER (status = 'failed') AS errors,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS total_seconds,
       first(step ORDER BY seconds DESC, n) FILTER (n > 1) AS slowest_step, max(seconds) AS slowest_seconds
FROM steps GROUP BY trace_id
