WITH records AS (
    SELECT DISTINCT partition_id, record_offset, make_timestamp(epoch_us(arrival_time)) AS arrival,
           names, kinds
    FROM course_decoded
    WHERE payload IS NOT NULL
), listed AS (
    SELECT *, unnest(list_distinct(names)) AS field_name FROM records
)
SELECT field_name,
       CASE kinds[list_position(names, field_name)]
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS record_count, count(*) / (SELECT count(*) FROM records) AS record_share,
       min(arrival) AS first_arrival, max(arrival) AS last_arrival,
       json_type = 'string'
           AND field_name IN ('course_id', 'user_id', 'session_id', 'event_type', 'event_time')
           AS expected
FROM listed
GROUP BY field_name, json_type
