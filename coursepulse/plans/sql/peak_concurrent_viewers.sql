WITH plays AS (
    SELECT course_id, event_second AS begins,
           lead(event_second) OVER (PARTITION BY course_id, user_id
                                    ORDER BY event_second, partition_id, record_offset) AS ends
    FROM video_accepted
    QUALIFY event_type = 'play_video' AND ends > begins
), changes AS (
    SELECT course_id, begins AS moment, 1 AS change FROM plays
    UNION ALL
    SELECT course_id, ends, -1 FROM plays
), levels AS (
    SELECT course_id, moment, sum(sum(change)) OVER course AS viewers,
           lead(moment) OVER course - moment AS lasts
    FROM changes
    GROUP BY course_id, moment
    WINDOW course AS (PARTITION BY course_id ORDER BY moment)
)
SELECT course_id, coalesce(max(viewers), 0)::BIGINT AS peak_viewers,
       first(moment ORDER BY viewers DESC, moment) AS peak_second,
       coalesce(sum(lasts) FILTER (viewers > 0), 0)::BIGINT AS busy_seconds
FROM (SELECT DISTINCT course_id FROM video_accepted)
LEFT JOIN levels USING (course_id)
GROUP BY course_id
