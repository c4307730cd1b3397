WITH daily AS (
    SELECT coalesce(channel, 'unknown') AS channel, created_at::DATE AS day, sum(total_amount) AS revenue
    FROM {{placed_orders}} WHERE day >= DATE '2025-07-01' - 210 AND day < DATE '2025-07-01' GROUP BY ALL
), runs AS (
    SELECT DISTINCT channel, unnest(['forecast', 'backtest']) AS run,
           unnest([DATE '2025-07-01', DATE '2025-06-03']) AS origin
    FROM daily
), days AS (
    SELECT *, coalesce(revenue, 0)::DOUBLE AS y
    FROM (SELECT *, unnest(range(-182, 28))::INT AS x, origin + x AS day FROM runs) LEFT JOIN daily USING (channel, day)
), trends AS (
    SELECT channel, run, regr_intercept(y, x) AS a, regr_slope(y, x) AS b FROM days WHERE x < 0 GROUP BY ALL
)
SELECT channel, run, day,
       greatest(a + b * x + avg(y - a - b * x) FILTER (x < 0) OVER (PARTITION BY channel, run, weekday(day)), 0)
           AS forecast_revenue,
       CASE WHEN run = 'backtest' THEN coalesce(revenue, 0)::DECIMAL(28, 2) END AS actual_revenue
FROM days JOIN trends USING (channel, run) QUALIFY x >= 0
