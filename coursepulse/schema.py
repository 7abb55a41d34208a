"""Names and schemas of the platform's topics and tables."""

USER_TOPIC = "user_topic"
COURSE_TOPIC = "course_topic"
VIDEO_TOPIC = "video_topic"
TOPICS = (USER_TOPIC, COURSE_TOPIC, VIDEO_TOPIC)

# Name of the typed event table that jobs write to.
EVENT_TABLE = "events_by_user_course"
# Directory where jobs export their offsets, with one subdirectory named after each job.
COMMIT_LOG = "offset_commits"

# Payload fields, in validation order.
EVENT_FIELDS = ("course_id", "user_id", "session_id", "event_type", "event_time")

# Required fields per topic. Metric jobs reject records that are missing any of them.
REQUIRED_FIELDS = {
    USER_TOPIC: ("user_id",),
    COURSE_TOPIC: EVENT_FIELDS,
    VIDEO_TOPIC: ("course_id", "user_id", "event_type", "event_time"),
}

PARTITION = ("topic", "partition_id")
RECORD_ID = ("partition_id", "record_offset")
LEARNER_KEY = ("user_id", "course_id")

RECORD_SCHEMA = (
    "record_offset bigint, partition_id bigint, arrival_time timestamp,"
    " record_key string, record_value string"
)
EVENT_SCHEMA = "course_id string, user_id bigint, session_id string, event_type string, event_time timestamp"
STORED_EVENT_SCHEMA = f"uuid string, {EVENT_SCHEMA}"
COMMIT_SCHEMA = "job_name string, topic string, partition_id bigint, next_offset bigint, commit_time timestamp"
QUARANTINE_SCHEMA = (
    "partition_id bigint, record_offset bigint, reason string, field_name string,"
    " record_key string, record_value string"
)

TABLE_SCHEMAS = {
    **dict.fromkeys(TOPICS, RECORD_SCHEMA),
    "stored_events": STORED_EVENT_SCHEMA,
    "archive_lines": "batch_ms bigint, file_no bigint, line_no bigint, line_text string",
    "offset_commits": COMMIT_SCHEMA,
    "prior_type_counts": (
        "course_id string, event_type string, partition_id bigint, event_count bigint"
    ),
}
