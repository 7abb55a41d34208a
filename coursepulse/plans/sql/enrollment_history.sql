WITH moments AS (
    SELECT course_id, user_id, event_time, count(*) AS events,
           max(list_position(['enroll', 'complete_course', 'unenroll'], event_type)) AS change
    FROM stored_events
    WHERE event_time IS NOT NULL
    GROUP BY ALL
), states AS (
    SELECT *,
           coalesce(last_value(change IGNORE NULLS)
                        OVER (PARTITION BY course_id, user_id ORDER BY event_time), 0) AS state
    FROM moments
), turns AS (
    SELECT *,
           state IS DISTINCT FROM lag(state)
               OVER (PARTITION BY course_id, user_id ORDER BY event_time) AS opens
    FROM states
), periods AS (
    SELECT *,
           max(event_time) FILTER (opens)
               OVER (PARTITION BY course_id, user_id ORDER BY event_time) AS valid_from
    FROM turns
)
SELECT course_id, user_id, valid_from,
       lead(valid_from) OVER (PARTITION BY course_id, user_id ORDER BY valid_from) AS valid_to,
       ['none', 'enroll', 'complete_course', 'unenroll'][state + 1] AS status,
       sum(events)::BIGINT AS event_count,
       count(DISTINCT event_time::DATE) AS active_days
FROM periods
GROUP BY course_id, user_id, valid_from, state
