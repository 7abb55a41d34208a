WITH commits AS (
    SELECT job_name, topic, partition_id, epoch_us(commit_time) AS micros,
           max(next_offset) AS position,
           lag(position) OVER (PARTITION BY job_name, topic, partition_id ORDER BY commit_time)
               - position AS set_back
    FROM offset_commits
    GROUP BY job_name, topic, partition_id, commit_time
), hours AS (
    SELECT unnest(generate_series(min(micros) // 3600000000, max(micros) // 3600000000)) AS hour
    FROM (SELECT micros FROM commits UNION ALL SELECT epoch_us(arrival_time) FROM all_topics)
), samples AS (
    SELECT job_name, topic, partition_id, micros // 3600000000 AS hour, true AS is_commit,
           micros // 1000000 * 1000000 AS taken, position, set_back
    FROM commits
    UNION ALL
    SELECT job_name, topic, partition_id, hour, false,
           (hour + 1) * 3600000000, arg_max(position, micros), null
    FROM hours JOIN commits ON micros < (hour + 1) * 3600000000
    GROUP BY job_name, topic, partition_id, hour
), lags AS (
    SELECT *,
           (SELECT max(record_offset) + 1
            FROM all_topics AS records
            WHERE records.topic = samples.topic AND records.partition_id = samples.partition_id
              AND epoch_us(arrival_time) < taken) - position AS distance
    FROM samples
)
SELECT job_name, topic, epoch_ms(hour * 3600000) AS hour_start,
       count(*) FILTER (is_commit) AS commit_count,
       max(if(distance < 0, 0, distance)) AS max_lag,
       (sum(if(distance < 0, 0, distance)) FILTER (NOT is_commit))::BIGINT AS end_lag,
       count(*) FILTER (set_back > 0) AS rewinds,
       sum(greatest(set_back, 0))::BIGINT AS rewound_offsets
FROM lags
GROUP BY ALL
