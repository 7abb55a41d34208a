WITH counted AS (
    SELECT *, make_timestamp(epoch_us(event_time))::DATE AS event_day,
           count(event_type) OVER (PARTITION BY course_id, user_id, event_type) AS with_type,
           event_day - (dense_rank() OVER (PARTITION BY course_id, user_id
                                           ORDER BY event_day NULLS LAST))::INT AS streak
    FROM stored_events
), streaks AS (
    SELECT *, count(DISTINCT event_day) OVER (PARTITION BY course_id, user_id, streak) AS streak_days
    FROM counted
)
SELECT course_id, user_id, count(*) AS event_count,
       count(DISTINCT nullif(session_id, '')) AS session_count,
       first(event_type ORDER BY with_type DESC, event_type) AS top_event_type,
       min(event_day) AS first_day, max(event_day) AS last_day,
       count(DISTINCT event_day) AS active_days, max(streak_days) AS longest_streak
FROM streaks
GROUP BY course_id, user_id
