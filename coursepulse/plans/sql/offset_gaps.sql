WITH records AS (
    SELECT DISTINCT topic, partition_id, record_offset,
           make_timestamp(epoch_us(arrival_time)) AS arrival
    FROM all_topics
)
SELECT topic, partition_id, record_offset + 1 AS first_missing,
       lead(record_offset) OVER offsets - 1 AS last_missing,
       last_missing - record_offset AS missing_count,
       arrival AS arrival_before, lead(arrival) OVER offsets AS arrival_after
FROM records
WINDOW offsets AS (PARTITION BY topic, partition_id ORDER BY record_offset)
QUALIFY missing_count > 0
