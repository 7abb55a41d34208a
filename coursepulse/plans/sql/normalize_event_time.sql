WITH candidates AS (
    -- The reading under the zone's offset of the day before, and under that of the day after.
    SELECT *,
           timezone('Europe/Paris', event_time - INTERVAL 24 HOURS) + INTERVAL 24 HOURS AS by_old,
           timezone('Europe/Paris', event_time + INTERVAL 24 HOURS) - INTERVAL 24 HOURS AS by_new
    FROM course_decoded
    WHERE event_time IS NOT NULL
), instants AS (
    SELECT *,
           epoch_ms(CASE WHEN timezone('Europe/Paris', by_old) != event_time
                          AND timezone('Europe/Paris', by_new) = event_time
                         THEN by_new ELSE by_old END) AS millis
    FROM candidates
)
SELECT partition_id, record_offset, raw_time, epoch_ms(millis) AS event_time,
       millis // 1000 AS epoch_second
FROM instants
