"""Declared schemas of every table the jobs read or write; nothing is inferred."""

RAW_LOGS = "req_seq BIGINT, collector STRING, received_at TIMESTAMP, body STRING"

TOPIC_RECORDS = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value STRING"

CONSUMER_OFFSETS = (
    "group_id STRING, topic STRING, partition INT, until_offset BIGINT, committed_at TIMESTAMP"
)

DAU_DOCS = (
    "index_name STRING, doc_id STRING, mid STRING, uid STRING, ar STRING, ch STRING, "
    "vc STRING, dt STRING, hr STRING, mi STRING, ts BIGINT"
)

MOVIE_DOCS = (
    "doc_id STRING, id BIGINT, name STRING, doubanScore DOUBLE, "
    "actorList ARRAY<STRUCT<name: STRING>>"
)

MOVIE_CHANGES = (
    "change_id BIGINT, doc_id STRING, id STRING, movie_name STRING, name STRING, "
    "changed_at TIMESTAMP"
)

# The nine-field daily-active record, in output order.
DAU_RECORD_COLUMNS = ["mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts"]

DAU_RECORD = (
    "mid STRING, uid STRING, ar STRING, ch STRING, vc STRING, dt STRING, hr STRING, "
    "mi STRING, ts BIGINT"
)
