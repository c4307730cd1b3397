WITH counted AS (
    SELECT span_days, phrase, count(*) FILTER (event_time >= DATE '2025-07-01' - span_days) AS searches,
           count(*) - searches AS earlier, searches / (earlier + 1) AS trend, unnest(['popular', 'trending']) AS ranking
    FROM (SELECT *, unnest([1, 7, 30]) AS span_days FROM {{typed_searches}})
    WHERE event_time >= DATE '2025-07-01' - 2 * span_days AND event_time < DATE '2025-07-01'
    GROUP BY span_days, phrase HAVING searches > 0
)
SELECT span_days, ranking, (row_number() OVER (
           PARTITION BY span_days, ranking ORDER BY if(ranking = 'trending', trend, 0) DESC, searches DESC,
           phrase))::INT
           AS position, phrase, searches, earlier, trend
FROM counted QUALIFY position <= 50
