WITH RECURSIVE stars AS (
    SELECT DISTINCT user_id, min(user_id) OVER (PARTITION BY session_id) AS other
    FROM stored_events
    WHERE session_id != ''
), links AS (
    SELECT user_id, other FROM stars UNION SELECT other, user_id FROM stars
), reachable (user_id, origin) AS (
    SELECT DISTINCT user_id, user_id FROM stored_events
    UNION
    SELECT other, origin FROM reachable JOIN links USING (user_id) WHERE origin < other
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable
GROUP BY user_id
