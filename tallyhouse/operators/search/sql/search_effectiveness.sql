WITH followed AS (
    SELECT *, EXISTS (SELECT 1 FROM storefront_events c WHERE c.event_type = 'search_click'
                      AND c.search_event_id = s.event_id) AS clicked,
           EXISTS (SELECT 1 FROM storefront_events p WHERE p.event_type = 'purchase' AND p.session_id = s.session_id
                   AND p.event_time > s.event_time) AS bought
    FROM {{typed_searches}} s
)
SELECT event_time::DATE AS day, phrase, count(*) AS searches, count(DISTINCT customer_id) AS users,
       count(*) FILTER (result_count = 0) AS zero_results, avg(result_count) AS avg_results,
       avg(latency_ms) AS avg_latency_ms, avg(clicked::INT) AS click_rate,
       avg((clicked AND bought)::INT) AS conversion_rate
FROM followed GROUP BY ALL
