WITH presses AS (
    SELECT review_id, unnest(votes) AS v, generate_subscripts(votes, 1) AS i FROM reviews
), voters AS (
    SELECT review_id, list(v.helpful ORDER BY v.voted_at DESC, i DESC) AS latest_first FROM presses
    WHERE v.voter IS NOT NULL AND v.helpful IS NOT NULL AND v.voted_at IS NOT NULL GROUP BY review_id, v.voter
), standing AS (
    SELECT review_id, latest_first[1] AS helpful FROM voters
    WHERE coalesce(list_position(latest_first, NOT helpful) - 1, len(latest_first)) % 2 = 1
)
SELECT review_id, count(helpful) AS total_votes, count(*) FILTER (helpful) AS helpful_votes,
       100 * helpful_votes / nullif(total_votes, 0) AS helpful_percentage
FROM reviews LEFT JOIN standing USING (review_id) GROUP BY review_id
