WITH refused AS (
    SELECT DISTINCT partition_id, record_offset, course_id, user_id, session_id, event_type,
           event_time, raw_user, raw_time,
           kinds[list_position(names, 'session_id')] AS session_kind,
           list_reverse(json_extract(payload, '$.*'))[list_position(names, 'user_id')] AS user_json
    FROM course_decoded
    WHERE user_id IS NULL OR session_id IS NULL OR event_time IS NULL
), mended AS (
    SELECT *,
           regexp_extract(coalesce(raw_user, user_json::VARCHAR), '^ *([+-]?[0-9]+) *$', 1) AS digits,
           regexp_extract(
               raw_time,
               '^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{1,9})?)?'
               || '(?:(?:[Zz]|[+-]\d\d:\d\d(?::\d\d)?)(?:\[[^\]]+\])?)?$',
               ['minute', 'seconds']) AS reading,
           try_cast(digits AS INTEGER)::BIGINT AS new_user,
           coalesce(session_id, CASE WHEN coalesce(session_kind, 'NULL') = 'NULL' THEN '' END)
               AS new_session,
           coalesce(event_time, try_cast(
               reading['minute'] || coalesce(nullif(reading['seconds'][1:7], ''), ':00')
               AS TIMESTAMP)) AS new_time
    FROM refused
)
SELECT partition_id, record_offset, course_id, new_user AS user_id, new_session AS session_id,
       event_type, new_time AS event_time,
       concat_ws(',', CASE WHEN user_id IS NULL THEN 'user_id' END,
                      CASE WHEN session_id IS NULL THEN 'session_id' END,
                      CASE WHEN event_time IS NULL THEN 'event_time' END) AS repaired_fields
FROM mended
WHERE course_id IS NOT NULL AND event_type IS NOT NULL
  AND new_user IS NOT NULL AND new_session IS NOT NULL AND new_time IS NOT NULL
