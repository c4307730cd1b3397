WITH slotted AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time::TIMESTAMP) AS window_start FROM {{distinct_storefront}}
), windows AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 15 MINUTE)) AS window_start
    FROM slotted
), series AS (
    SELECT unnest(['events', 'searches', 'errors', 'purchases', 'revenue']) AS metric, window_start,
           unnest([count(event_id), count(*) FILTER (event_type = 'search'), count(*) FILTER (event_type = 'error'),
                   count(*) FILTER (event_type = 'purchase'),
                   coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)])::DOUBLE AS observed
    FROM windows LEFT JOIN slotted USING (window_start) GROUP BY window_start
), histories AS (
    SELECT *, list(observed) OVER (
               PARTITION BY metric ORDER BY window_start ROWS BETWEEN 96 PRECEDING AND 1 PRECEDING) AS history
    FROM series
)
SELECT metric, window_start, observed, list_avg(history) AS baseline, list_stddev_samp(history) AS deviation,
       (observed - baseline) / deviation AS z
FROM histories WHERE len(history) = 96 AND list_min(history) < list_max(history) AND round(abs(z), 11) > 3
