SELECT 'course_type' AS grain, course_id, event_type, count(*) AS event_count,
       count(DISTINCT user_id) AS user_count
FROM stored_events GROUP BY course_id, event_type
UNION ALL
SELECT 'course', course_id, NULL, count(*), count(DISTINCT user_id)
FROM stored_events GROUP BY course_id
UNION ALL
SELECT 'type', NULL, event_type, count(*), count(DISTINCT user_id)
FROM stored_events GROUP BY event_type
UNION ALL
SELECT 'all', NULL, NULL, count(*), count(DISTINCT user_id)
FROM stored_events
