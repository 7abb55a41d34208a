SELECT topic, arrival_time AS silent_from,
       lead(arrival_time) OVER (PARTITION BY topic ORDER BY arrival_time) AS silent_until,
       (epoch_us(silent_until) - epoch_us(arrival_time)) // 1000 AS silent_ms
FROM all_topics
QUALIFY silent_ms >= 30000
