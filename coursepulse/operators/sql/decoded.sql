-- Every row of a table of records, with its payload's members and its five typed fields.
WITH objects AS (
    -- DuckDB's parser also takes NaN, Infinity and trailing commas, which strict JSON does not.
    SELECT *,
           CASE WHEN regexp_matches(record_value, '^[ \t\r\n]*\{') AND json_valid(record_value)
                     AND NOT regexp_matches(
                         regexp_replace(record_value, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                         '(?i)nan|inf|,\s*[\]}]')
                THEN record_value END AS payload
    FROM $records
), members AS (
    -- Reversed, so that the first position of a name holds its last value.
    SELECT *,
           list_reverse(json_keys(payload)) AS names,
           list_reverse(json_type(payload, '$.*')) AS kinds,
           list_reverse(list_transform(
               json_extract(payload, '$.*'),
               lambda member: CASE WHEN json_type(member) = 'VARCHAR' THEN member ->> '$' END
           )) AS texts
    FROM objects
), fields AS (
    SELECT *,
           texts[list_position(names, 'course_id')] AS course_id,
           texts[list_position(names, 'user_id')] AS raw_user,
           texts[list_position(names, 'session_id')] AS session_id,
           texts[list_position(names, 'event_type')] AS event_type,
           texts[list_position(names, 'event_time')] AS raw_time
    FROM members
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(raw_user, '[+-]?[0-9]+')
                THEN try_cast(raw_user AS INTEGER)::BIGINT END AS user_id,
           CASE WHEN regexp_full_match(
                    raw_time,
                    '\d{4}-\d\d-\d\d[Tt]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?'
                    || '(([Zz]|[+-]\d\d:\d\d(:\d\d)?)(\[[^\]]+\])?)?')
                THEN try_cast(
                    raw_time[1:10] || ' ' || raw_time[12:16]
                    || coalesce(nullif(regexp_extract(raw_time[17:], '^:\d\d(\.\d{1,3})?'), ''), ':00')
                    AS TIMESTAMP) END AS event_time
    FROM fields
)
SELECT *, epoch_ms(event_time) // 1000 AS event_second FROM typed
