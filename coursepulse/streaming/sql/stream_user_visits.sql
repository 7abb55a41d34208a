WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap
    FROM user_accepted
    WHERE course_id IS NOT NULL AND session_id IS NOT NULL AND event_type IS NOT NULL
      AND event_time IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (gap > INTERVAL 30 MINUTES)
               OVER (PARTITION BY user_id ORDER BY event_time) AS visit_no
    FROM gaps
)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end,
       count(*) AS event_count, count(DISTINCT course_id) AS course_count
FROM numbered
GROUP BY user_id, visit_no
