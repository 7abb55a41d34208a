WITH members AS (
    SELECT course_id, user_id, count(*) OVER (PARTITION BY course_id) AS audience
    FROM stored_events
    GROUP BY course_id, user_id
), pairs AS (
    SELECT one.course_id, other.course_id AS other_course_id, count(*) AS shared_users,
           count(*) / (one.audience + other.audience - count(*)) AS jaccard
    FROM members AS one
    JOIN members AS other ON one.user_id = other.user_id AND one.course_id != other.course_id
    GROUP BY one.course_id, other.course_id, one.audience, other.audience
)
SELECT course_id,
       (row_number() OVER (PARTITION BY course_id ORDER BY jaccard DESC, other_course_id))::INT AS place,
       other_course_id, shared_users, jaccard
FROM pairs
QUALIFY place <= 5
