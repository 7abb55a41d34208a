-- One row per archived record, put together from its lines.
WITH numbered AS (
    SELECT *,
           sum(starts_with(line_text, '(')::INT)
               OVER (PARTITION BY batch_ms, file_no ORDER BY line_no) AS record_no
    FROM archive_lines
), joined AS (
    SELECT batch_ms, file_no, min(line_no) AS line_no, count(*) AS line_count,
           string_agg(line_text, chr(10) ORDER BY line_no) AS whole
    FROM numbered
    GROUP BY batch_ms, file_no, record_no
), checked AS (
    SELECT *,
           starts_with(whole, '(') AND ends_with(whole, ')') AND contains(whole, ',') AS intact,
           substr(whole, 2, greatest(length(whole) - 2, 0)) AS inside,
           coalesce(nullif(strpos(inside, ',{'), 0), strpos(inside, ',')) AS comma
    FROM joined
)
SELECT batch_ms, file_no, line_no, line_count, intact,
       CASE WHEN intact THEN nullif(left(inside, comma - 1), 'null') END AS record_key,
       CASE WHEN intact THEN nullif(substr(inside, comma + 1), 'null') ELSE whole END AS record_value
FROM checked
