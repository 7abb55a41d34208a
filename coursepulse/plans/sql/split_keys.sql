WITH records AS (
    SELECT *, row_number() OVER arrivals AS record_no,
           partition_id != lag(partition_id) OVER arrivals AS moved
    FROM (SELECT DISTINCT * FROM all_topics WHERE record_key IS NOT NULL)
    WINDOW arrivals AS (
        PARTITION BY topic, record_key ORDER BY arrival_time, partition_id, record_offset)
)
SELECT topic, record_key, count(DISTINCT partition_id) AS partition_count, count(*) AS record_count,
       arg_min(partition_id, record_no) AS first_partition,
       arg_max(partition_id, record_no) AS last_partition,
       count(*) FILTER (moved) AS moves,
       make_timestamp(min(epoch_us(arrival_time)) FILTER (moved)) AS first_move_time
FROM records
GROUP BY topic, record_key
HAVING partition_count > 1
