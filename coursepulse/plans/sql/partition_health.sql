WITH records AS (
    SELECT *, count(*) AS deliveries FROM all_topics GROUP BY ALL
), counted AS (
    SELECT *,
           count(*) OVER (PARTITION BY topic, partition_id, epoch_us(arrival_time) // 10000000)
               AS in_batch,
           count(record_key) OVER (PARTITION BY topic, partition_id, record_key) AS with_key
    FROM records
)
SELECT topic, partition_id, count(*) AS record_count, sum(deliveries - 1)::BIGINT AS redelivered,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS record_share,
       coalesce(sum(strlen(record_value)), 0)::BIGINT AS value_bytes,
       count(*) - count(record_key) AS null_keys, max(in_batch) AS peak_batch_records,
       first(record_key ORDER BY with_key DESC, record_key) AS top_key,
       max(with_key) AS top_key_records
FROM counted
GROUP BY topic, partition_id
