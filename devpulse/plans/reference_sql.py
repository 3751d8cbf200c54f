"""Reference SQL (DuckDB dialect) stating what the deterministic queries return.

Each constant reads the stored tables as views named after them (``raw_logs``,
``topic_records``, ``consumer_offsets``, ``dau_docs``, ``movie_docs``, ``movie_changes``)
and returns the same columns as the Spark query of the same name. Tests run them in
DuckDB and compare row sets; they are checks, never part of a Spark plan.
"""

from __future__ import annotations

# Launch-topic records checked and typed: validity reason, envelope fields, event day.
LAUNCH_CTES = """
WITH raw AS (
    SELECT "partition", "offset", "timestamp", value,
           CASE WHEN json_valid(value) THEN value END AS j
    FROM topic_records WHERE topic = 'app_start'
), checked AS (
    SELECT *, json_type(j) AS top_type, json_type(j, '$.ts') AS ts_type, j->>'$.ts' AS ts_text,
           json_type(j, '$.common') AS common_type, json_type(j, '$.common.mid') AS mid_type
    FROM raw
), typed AS (
    SELECT "partition", "offset", "timestamp", value,
           CASE WHEN coalesce(top_type, '') <> 'OBJECT' THEN 'not_json_object'
                WHEN ts_type IS NULL OR ts_type = 'NULL' THEN 'missing_ts'
                WHEN NOT (ts_type IN ('BIGINT', 'UBIGINT')
                          OR (ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]+')))
                     OR TRY_CAST(ts_text AS BIGINT) IS NULL THEN 'bad_ts'
                WHEN coalesce(common_type, '') <> 'OBJECT' THEN 'missing_common'
                WHEN coalesce(mid_type, '') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                     THEN 'missing_mid'
           END AS reason,
           j->>'$.common.mid' AS mid, j->>'$.common.uid' AS uid, j->>'$.common.ar' AS ar,
           j->>'$.common.ch' AS ch, j->>'$.common.vc' AS vc, j->>'$.start' AS "start",
           TRY_CAST(ts_text AS BIGINT) AS ts
    FROM checked
), valid AS (
    SELECT "partition", "offset", "timestamp", mid, uid, ar, ch, vc, "start", ts,
           strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS dt,
           strftime(make_timestamp(ts * 1000), '%H') AS hr
    FROM typed WHERE reason IS NULL
), winners AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY "timestamp", "partition", "offset") = 1
)
"""

# The same chain with event days cut in Asia/Shanghai.
LAUNCH_CTES_SHANGHAI = LAUNCH_CTES.replace(
    "make_timestamp(ts * 1000)",
    "((make_timestamp(ts * 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai')",
)

# Landing requests, one per req_seq, with arrival day and route.
REQUEST_CTES = """
WITH req AS (
    SELECT * FROM raw_logs QUALIFY row_number() OVER (PARTITION BY req_seq ORDER BY req_seq) = 1
), rj AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM req
), routed AS (
    SELECT req_seq, collector, received_at, body, j,
           strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS ingest_dt,
           CASE WHEN coalesce(json_type(j), '') <> 'OBJECT' THEN 'quarantine'
                WHEN length(j->>'$.start') > 0 THEN 'launch'
                ELSE 'event' END AS route
    FROM rj
)
"""

# Latest commit per (group, topic, partition).
LATEST_COMMITS = """
SELECT group_id, topic, "partition", until_offset, committed_at, commits FROM (
    SELECT *, count(*) OVER (PARTITION BY group_id, topic, "partition") AS commits,
           row_number() OVER (PARTITION BY group_id, topic, "partition"
                              ORDER BY committed_at DESC, until_offset DESC) AS rn
    FROM consumer_offsets
) WHERE rn = 1
"""

SAVED_DAU_APP = """
SELECT "partition", until_offset FROM consumer_offsets
WHERE group_id = 'dau_app' AND topic = 'app_start'
QUALIFY row_number() OVER (PARTITION BY "partition" ORDER BY committed_at DESC, until_offset DESC) = 1
"""

PARSE_APP_LOG = LAUNCH_CTES + """
SELECT "partition", "offset", mid, uid, ar, ch, vc, "start", ts FROM valid
"""

QUARANTINE_APP_LOGS = LAUNCH_CTES + """
SELECT "partition", "offset", value, reason FROM typed WHERE reason IS NOT NULL
"""

QUARANTINE_REASON_COUNTS = LAUNCH_CTES + """
SELECT "partition", reason, count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM typed WHERE reason IS NOT NULL GROUP BY ALL
"""

EVENT_DAY_HOUR = LAUNCH_CTES + """
SELECT "partition", "offset", ts, dt, hr FROM valid
"""

DAU_RECORD = LAUNCH_CTES + """
SELECT "partition", "offset", mid, uid, ar, ch, vc, dt, hr, '00' AS mi, ts FROM valid
"""

PROCESSING_DAY_INDEX_NAME = """
SELECT "partition", "offset",
       'dau_info_' || strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d') AS index_name
FROM topic_records WHERE topic = 'app_start'
"""

FIRST_LAUNCH_PER_DAY = LAUNCH_CTES + """
SELECT "partition", "offset", mid, uid, ar, ch, vc, "start", dt, hr, ts FROM winners
"""

DAILY_ACTIVE_DEVICES = LAUNCH_CTES + """
SELECT dt, count(DISTINCT mid) AS devices FROM valid GROUP BY dt
"""

DAILY_ACTIVE_DEVICES_LOCAL_TZ = LAUNCH_CTES_SHANGHAI + """
SELECT dt, count(DISTINCT mid) AS devices FROM valid GROUP BY dt
"""

DAILY_DEVICE_SET = LAUNCH_CTES + """
SELECT DISTINCT dt, mid FROM valid
"""

DAU_BY_HOUR = LAUNCH_CTES + """
SELECT dt, hr, count(*) AS devices FROM winners GROUP BY ALL
"""

DAU_BY_AREA = LAUNCH_CTES + """
SELECT dt, ar, count(*) AS devices, count(*) / sum(count(*)) OVER (PARTITION BY dt) AS share
FROM winners GROUP BY dt, ar
"""

DAU_ROLLUP_CHANNEL_VERSION = LAUNCH_CTES + """
SELECT CASE grouping(dt, ch, vc) WHEN 0 THEN 'dt_ch_vc' WHEN 1 THEN 'dt_ch'
                                 WHEN 3 THEN 'dt' ELSE 'all' END AS level,
       dt, ch, vc, count(*) AS devices
FROM winners GROUP BY ROLLUP (dt, ch, vc)
"""

DEVICE_FIRST_SEEN_DAY = LAUNCH_CTES + """
SELECT mid, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS active_days,
       count(*) AS launches
FROM valid GROUP BY mid
"""

NEW_DEVICES_PER_DAY = LAUNCH_CTES + """
, pairs AS (SELECT DISTINCT dt, mid FROM valid)
, firsts AS (SELECT mid, min(dt) AS first_dt FROM pairs GROUP BY mid)
SELECT p.dt, count(*) AS active, count(*) FILTER (WHERE p.dt = f.first_dt) AS new_devices,
       count(*) - count(*) FILTER (WHERE p.dt = f.first_dt) AS returning
FROM pairs p JOIN firsts f USING (mid) GROUP BY p.dt
"""

NEXT_DAY_RETENTION = LAUNCH_CTES + """
, pairs AS (SELECT DISTINCT dt, mid FROM valid)
SELECT a.dt, count(*) AS active, count(b.mid) AS retained, count(b.mid) / count(*) AS rate
FROM pairs a LEFT JOIN pairs b
  ON b.mid = a.mid AND CAST(b.dt AS DATE) = CAST(a.dt AS DATE) + 1
GROUP BY a.dt
"""

ROLLING_7DAY_ACTIVE_DEVICES = LAUNCH_CTES + """
, pairs AS (SELECT DISTINCT dt, mid FROM valid)
, days AS (SELECT DISTINCT dt FROM pairs)
SELECT d.dt, count(DISTINCT p.mid) AS devices_7d
FROM days d JOIN pairs p
  ON CAST(p.dt AS DATE) BETWEEN CAST(d.dt AS DATE) - 6 AND CAST(d.dt AS DATE)
GROUP BY d.dt
"""

MONTHLY_ACTIVE_DEVICES = LAUNCH_CTES + """
SELECT substr(dt, 1, 7) AS month, count(DISTINCT mid) AS devices, count(DISTINCT dt) AS active_days
FROM valid GROUP BY 1
"""

LAUNCH_HEAVY_DEVICES = LAUNCH_CTES + """
, per AS (SELECT dt, mid, count(*) AS launches FROM valid GROUP BY ALL)
, tot AS (SELECT dt, count(*) AS n FROM valid GROUP BY dt)
SELECT dt, CAST(rank AS INTEGER) AS rank, mid, launches, share FROM (
    SELECT per.dt, row_number() OVER (PARTITION BY per.dt ORDER BY launches DESC, mid) AS rank,
           mid, launches, launches / n AS share
    FROM per JOIN tot USING (dt)
) WHERE rank <= 10
"""

ARRIVAL_VS_EVENT_WINNERS = LAUNCH_CTES + """
, a AS (
    SELECT dt, mid, "partition" AS ap, "offset" AS ao, ts AS ats FROM valid
    QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY "timestamp", "partition", "offset") = 1
), e AS (
    SELECT dt, mid, "partition" AS ep, "offset" AS eo, ts AS ets FROM valid
    QUALIFY row_number() OVER (PARTITION BY dt, mid
                               ORDER BY ts, "timestamp", "partition", "offset") = 1
)
SELECT dt, mid, ap AS arrival_partition, ao AS arrival_offset, ats AS arrival_ts,
       ep AS event_partition, eo AS event_offset, ets AS event_ts
FROM a JOIN e USING (dt, mid) WHERE ap <> ep OR ao <> eo
"""

LATE_ARRIVAL_PROFILE = LAUNCH_CTES + """
, d AS (SELECT dt, epoch_us("timestamp") // 1000 - ts AS delay FROM valid)
SELECT dt,
       CASE WHEN delay < 0 THEN 'early' WHEN delay < 60000 THEN '<1m'
            WHEN delay < 3600000 THEN '<1h' WHEN delay < 86400000 THEN '<1d'
            ELSE '>=1d' END AS bucket,
       count(*) AS records, max(delay) AS max_delay_ms
FROM d GROUP BY ALL
"""

STREAM_LATE_ARRIVALS = LAUNCH_CTES + """
, w AS (
    SELECT *, epoch_us("timestamp") AS arrived_us,
           epoch_us(CAST(CAST(dt AS DATE) + 1 AS TIMESTAMP)) AS end_us
    FROM winners
)
SELECT mid, dt, ts, "timestamp" AS arrived_at, (arrived_us - end_us) // 3600000000 AS hours_late
FROM w WHERE arrived_us >= end_us
"""

STREAM_STATE_EXPIRY = LAUNCH_CTES + """
, ordered AS (
    SELECT *, epoch_us("timestamp") AS us,
           lag(epoch_us("timestamp")) OVER (PARTITION BY dt
                                           ORDER BY "timestamp", "partition", "offset") AS prev_us
    FROM valid
), seg AS (
    SELECT *, sum(CASE WHEN us - prev_us >= 86400000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY dt ORDER BY "timestamp", "partition", "offset"
                    ROWS UNBOUNDED PRECEDING) AS segment
    FROM ordered
)
SELECT "partition", "offset", mid, uid, ar, ch, vc, dt, hr, '00' AS mi, ts FROM seg
QUALIFY row_number() OVER (PARTITION BY dt, segment, mid
                           ORDER BY "timestamp", "partition", "offset") = 1
"""

OFFSET_RANGES = """
SELECT (epoch_us("timestamp") // 1000) // 5000 AS batch_id, "partition",
       min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS records
FROM topic_records WHERE topic = 'app_start' GROUP BY ALL
"""

BATCH_ROW_COUNTS = LAUNCH_CTES + """
SELECT (epoch_us(t."timestamp") // 1000) // 5000 AS batch_id, t."partition",
       count(*) AS records_in, count(*) FILTER (WHERE t.reason IS NULL) AS valid,
       count(w."offset") AS written
FROM typed t LEFT JOIN winners w ON w."partition" = t."partition" AND w."offset" = t."offset"
GROUP BY ALL
"""

DAU_BATCH = LAUNCH_CTES + """
SELECT mid, uid, ar, ch, vc, dt, hr, '00' AS mi, ts FROM winners
"""

STREAM_FIRST_LAUNCH = LAUNCH_CTES + """
SELECT "partition", "offset", mid, uid, ar, ch, vc, dt, hr, ts FROM winners
"""

DAILY_PARTITIONED_WRITE = LAUNCH_CTES + """
SELECT dt AS day, mid, uid, ar, ch, vc, dt, hr, '00' AS mi, ts FROM winners
"""

NEW_DEVICES_INCREMENT = LAUNCH_CTES + """
SELECT mid, uid, ar, ch, vc, dt, hr, '00' AS mi, ts FROM winners w
WHERE NOT EXISTS (SELECT 1 FROM dau_docs d WHERE d.dt = w.dt AND d.mid = w.mid)
"""

KEYED_UPSERT = LAUNCH_CTES + """
, tgt AS (
    SELECT mid, uid, ar, ch, vc, dt, hr, mi, ts FROM dau_docs
    QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, index_name) = 1
), src AS (SELECT mid, uid, ar, ch, vc, dt, hr, '00' AS mi, ts FROM winners)
SELECT * FROM src
UNION ALL
SELECT * FROM tgt WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.dt = tgt.dt AND src.mid = tgt.mid)
"""

LEGACY_INDEX_LAYOUT = LAUNCH_CTES + """
SELECT 'dau_info_' || strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d') AS index_name,
       mid AS doc_id, mid, uid, ar, ch, vc, dt, hr, '00' AS mi, ts
FROM winners
QUALIFY row_number() OVER (
    PARTITION BY strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d'), mid
    ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

DAU_INDEX_RECONCILE = LAUNCH_CTES + """
, idx AS (
    SELECT dt, mid, ts FROM dau_docs
    QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, index_name) = 1
), rec AS (SELECT dt, mid, ts FROM winners WHERE dt IN (SELECT dt FROM dau_docs))
SELECT coalesce(i.dt, r.dt) AS dt, coalesce(i.mid, r.mid) AS mid,
       CASE WHEN r.mid IS NULL THEN 'index_only' WHEN i.mid IS NULL THEN 'recomputed_only'
            ELSE 'ts_differs' END AS status,
       i.ts AS index_ts, r.ts AS recomputed_ts
FROM idx i FULL OUTER JOIN rec r ON i.dt = r.dt AND i.mid = r.mid
WHERE i.mid IS NULL OR r.mid IS NULL OR i.ts <> r.ts
"""

DAU_INDEX_INVENTORY = """
SELECT index_name, count(*) AS docs, count(DISTINCT mid) AS devices, min(dt) AS min_dt,
       max(dt) AS max_dt,
       count(*) FILTER (WHERE dt <> regexp_replace(index_name, '^dau_info_', '')) AS off_day_docs,
       count(*) FILTER (WHERE uid IS NULL) AS null_uid_docs
FROM dau_docs GROUP BY index_name
"""

STREAM_RESUME = LAUNCH_CTES.replace(
    "FROM topic_records WHERE topic = 'app_start'",
    """FROM topic_records r
    WHERE topic = 'app_start' AND NOT EXISTS (
        SELECT 1 FROM (""" + SAVED_DAU_APP + """) s
        WHERE s."partition" = r."partition" AND r."offset" < s.until_offset)""",
) + """
SELECT mid, uid, ar, ch, vc, dt, hr, '00' AS mi, ts FROM winners w
WHERE NOT EXISTS (SELECT 1 FROM dau_docs d WHERE d.dt = w.dt AND d.mid = w.mid)
"""

INGEST_RAW_LOGS = REQUEST_CTES + """
SELECT req_seq, collector, received_at, body FROM req
"""

ROUTE_LOGS = REQUEST_CTES + """
SELECT req_seq, route FROM routed
"""

ARCHIVE_RAW_LOGS = REQUEST_CTES + """
SELECT ingest_dt, req_seq, body FROM routed
"""

COLLECT_APP_LOGS = REQUEST_CTES + """
SELECT req_seq, ingest_dt, route, body FROM routed
"""

ROUTE_COUNTS_BY_DAY = REQUEST_CTES + """
SELECT ingest_dt, count(*) AS requests, count(*) FILTER (WHERE route = 'launch') AS launches,
       count(*) FILTER (WHERE route = 'event') AS events,
       count(*) FILTER (WHERE route = 'quarantine') AS quarantined
FROM routed GROUP BY ingest_dt
"""

REPEATED_MESSAGES = REQUEST_CTES + """
SELECT body, count(*) AS copies, min(req_seq) AS first_req_seq,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT collector) AS collectors
FROM req GROUP BY body HAVING count(*) >= 2
"""

EXTRACT_COMMON_FIELDS = REQUEST_CTES + """
SELECT req_seq, j->>'$.common.mid' AS mid, j->>'$.common.uid' AS uid, j->>'$.common.ar' AS ar,
       j->>'$.common.ch' AS ch, j->>'$.common.vc' AS vc
FROM routed WHERE route <> 'quarantine'
"""

MESSAGE_FIELD_PROFILE = REQUEST_CTES + """
, objs AS (SELECT j FROM routed WHERE route <> 'quarantine')
, top AS (
    SELECT k AS path, json_type(json_extract(j, '$."' || k || '"')) AS t
    FROM (SELECT j, unnest(json_keys(j)) AS k FROM objs)
), com AS (
    SELECT 'common.' || k AS path, json_type(json_extract(c, '$."' || k || '"')) AS t
    FROM (SELECT c, unnest(json_keys(c)) AS k
          FROM (SELECT json_extract(j, '$.common') AS c FROM objs
                WHERE json_type(j, '$.common') = 'OBJECT'))
)
SELECT path, count(*) AS requests, count(*) FILTER (WHERE t = 'NULL') AS null_values,
       count(*) FILTER (WHERE t = 'VARCHAR') AS string_values
FROM (SELECT * FROM top UNION ALL SELECT * FROM com) GROUP BY path
"""

DAU_BACKFILL_FROM_ARCHIVE = REQUEST_CTES + """
, launch AS (
    SELECT req_seq, received_at, j, json_type(j, '$.ts') AS ts_type, j->>'$.ts' AS ts_text,
           json_type(j, '$.common') AS common_type, json_type(j, '$.common.mid') AS mid_type
    FROM routed WHERE route = 'launch'
), ok AS (
    SELECT req_seq, received_at, j->>'$.common.mid' AS mid, j->>'$.common.uid' AS uid,
           j->>'$.common.ar' AS ar, j->>'$.common.ch' AS ch, j->>'$.common.vc' AS vc,
           TRY_CAST(ts_text AS BIGINT) AS ts
    FROM launch
    WHERE ts_type IS NOT NULL AND ts_type <> 'NULL'
      AND (ts_type IN ('BIGINT', 'UBIGINT')
           OR (ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]+')))
      AND TRY_CAST(ts_text AS BIGINT) IS NOT NULL
      AND common_type = 'OBJECT' AND mid_type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
), labelled AS (
    SELECT *, strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS dt,
           strftime(make_timestamp(ts * 1000), '%H') AS hr
    FROM ok
)
SELECT mid, uid, ar, ch, vc, dt, hr, '00' AS mi, ts FROM labelled
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY received_at, req_seq) = 1
"""

LATEST_COMMITTED_OFFSETS = LATEST_COMMITS

OFFSET_COMMIT_ANOMALIES = """
SELECT group_id, topic, "partition", committed_at, prev AS previous_offset, until_offset,
       prev - until_offset AS rewound
FROM (
    SELECT *, lag(until_offset) OVER (PARTITION BY group_id, topic, "partition"
                                      ORDER BY committed_at, until_offset) AS prev
    FROM consumer_offsets
) WHERE until_offset < prev
"""

CONSUMER_LAG = """
WITH latest AS (""" + LATEST_COMMITS + """),
ext AS (
    SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset
    FROM topic_records GROUP BY ALL
), grp AS (SELECT DISTINCT group_id, topic FROM consumer_offsets)
SELECT g.group_id, g.topic, e."partition", e.first_offset, e.end_offset,
       l.until_offset AS committed,
       e.end_offset - coalesce(l.until_offset, e.first_offset) AS lag
FROM grp g JOIN ext e ON e.topic = g.topic
LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = g.topic AND l."partition" = e."partition"
"""

READ_FROM_SAVED_OFFSETS = """
WITH saved AS (""" + SAVED_DAU_APP + """)
SELECT r."partition", r."offset", r."timestamp", r.value
FROM topic_records r LEFT JOIN saved s ON s."partition" = r."partition"
WHERE r.topic = 'app_start' AND (s.until_offset IS NULL OR r."offset" >= s.until_offset)
"""

SAVE_CONSUMER_OFFSETS = """
WITH saved AS (""" + SAVED_DAU_APP + """),
read AS (
    SELECT r."partition", max(r."offset") + 1 AS read_end
    FROM topic_records r LEFT JOIN saved s ON s."partition" = r."partition"
    WHERE r.topic = 'app_start' AND (s.until_offset IS NULL OR r."offset" >= s.until_offset)
    GROUP BY r."partition"
), parts AS (
    SELECT DISTINCT "partition" FROM topic_records WHERE topic = 'app_start'
    UNION SELECT "partition" FROM saved
)
SELECT 'dau_app' AS group_id, 'app_start' AS topic, p."partition",
       coalesce(r.read_end, s.until_offset) AS until_offset
FROM parts p LEFT JOIN read r ON r."partition" = p."partition"
LEFT JOIN saved s ON s."partition" = p."partition"
"""

SUBSCRIBE_TOPIC = """
SELECT "partition", "offset", "timestamp", value FROM topic_records WHERE topic = 'app_start'
"""

COLLECTION_SCAN = """
SELECT doc_id, id, name, doubanScore, actorList FROM movie_docs
"""

# Title tokens: maximal runs of Unicode letters and digits, lower-cased.
TITLE_TOKENS = "regexp_extract_all(lower(name), '[\\p{L}\\p{N}]+')"

MATCH_TEXT = f"""
SELECT doc_id, id, name FROM movie_docs
WHERE len(list_intersect({TITLE_TOKENS}, ['red'])) > 0
"""

MATCH_VALUE = """
SELECT doc_id, id, name FROM movie_docs WHERE id = 1
"""

TERM_FILTER_ACTOR = """
SELECT doc_id, id, name, hits FROM (
    SELECT doc_id, id, name,
           CAST(coalesce(len(list_filter(actorList, lambda x: x.name = 'lan qiu mo')), 0) AS INTEGER) AS hits
    FROM movie_docs
) WHERE hits > 0
"""

MATCHING_MOVIES = f"""
SELECT * FROM movie_docs
WHERE len(list_intersect({TITLE_TOKENS}, ['red'])) > 0
  AND coalesce(len(list_filter(actorList, lambda x: x.name = 'lan qiu mo')), 0) > 0
"""

BOOL_SEARCH_FILTER = f"""
SELECT doc_id, id, name, doubanScore FROM ({MATCHING_MOVIES})
"""

SORT_BY_SCORE = """
SELECT row_number() OVER (ORDER BY doubanScore DESC NULLS LAST, id ASC NULLS LAST, doc_id) AS rank,
       doc_id, id, doubanScore
FROM movie_docs
"""

PAGINATE = """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY doubanScore DESC NULLS LAST, id ASC NULLS LAST, doc_id) AS rank,
           doc_id, id, name, doubanScore
    FROM movie_docs
) WHERE rank <= 20
"""

MOVIE_SEARCH = f"""
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY doubanScore DESC NULLS LAST, id ASC NULLS LAST, doc_id) AS rank,
           doc_id, id, name, doubanScore,
           '(id,' || coalesce(CAST(id AS VARCHAR), 'null') || '),(name,' || coalesce(name, 'null')
           || '),(doubanScore,' || coalesce(CAST(doubanScore AS VARCHAR), 'null')
           || '),(actorList,' || coalesce(CAST(to_json(actorList) AS VARCHAR), 'null') || ')' AS line
    FROM ({MATCHING_MOVIES})
) WHERE rank <= 20
"""

FORMAT_HITS = f"""
SELECT rank, doc_id, line FROM ({MOVIE_SEARCH})
"""

DOCUMENT_PUT = """
SELECT doc_id, id, movie_name, name, changed_at, change_id, puts FROM (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS puts,
           row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM movie_changes
) WHERE rn = 1
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "parse_app_log": PARSE_APP_LOG,
    "quarantine_app_logs": QUARANTINE_APP_LOGS,
    "quarantine_reason_counts": QUARANTINE_REASON_COUNTS,
    "event_day_hour": EVENT_DAY_HOUR,
    "dau_record": DAU_RECORD,
    "processing_day_index_name": PROCESSING_DAY_INDEX_NAME,
    "first_launch_per_day": FIRST_LAUNCH_PER_DAY,
    "daily_active_devices": DAILY_ACTIVE_DEVICES,
    "daily_active_devices_local_tz": DAILY_ACTIVE_DEVICES_LOCAL_TZ,
    "daily_device_set": DAILY_DEVICE_SET,
    "dau_by_hour": DAU_BY_HOUR,
    "dau_by_area": DAU_BY_AREA,
    "dau_rollup_channel_version": DAU_ROLLUP_CHANNEL_VERSION,
    "device_first_seen_day": DEVICE_FIRST_SEEN_DAY,
    "new_devices_per_day": NEW_DEVICES_PER_DAY,
    "next_day_retention": NEXT_DAY_RETENTION,
    "rolling_7day_active_devices": ROLLING_7DAY_ACTIVE_DEVICES,
    "monthly_active_devices": MONTHLY_ACTIVE_DEVICES,
    "launch_heavy_devices": LAUNCH_HEAVY_DEVICES,
    "arrival_vs_event_winners": ARRIVAL_VS_EVENT_WINNERS,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE,
    "stream_late_arrivals": STREAM_LATE_ARRIVALS,
    "stream_state_expiry": STREAM_STATE_EXPIRY,
    "offset_ranges": OFFSET_RANGES,
    "batch_row_counts": BATCH_ROW_COUNTS,
    "dau_batch": DAU_BATCH,
    "daily_partitioned_write": DAILY_PARTITIONED_WRITE,
    "new_devices_increment": NEW_DEVICES_INCREMENT,
    "keyed_upsert": KEYED_UPSERT,
    "dau_reference_overwrite": LEGACY_INDEX_LAYOUT,
    "dau_index_reconcile": DAU_INDEX_RECONCILE,
    "dau_index_inventory": DAU_INDEX_INVENTORY,
    "stream_resume": STREAM_RESUME,
    "ingest_raw_logs": INGEST_RAW_LOGS,
    "route_logs": ROUTE_LOGS,
    "archive_raw_logs": ARCHIVE_RAW_LOGS,
    "collect_app_logs": COLLECT_APP_LOGS,
    "route_counts_by_day": ROUTE_COUNTS_BY_DAY,
    "repeated_messages": REPEATED_MESSAGES,
    "extract_common_fields": EXTRACT_COMMON_FIELDS,
    "message_field_profile": MESSAGE_FIELD_PROFILE,
    "dau_backfill_from_archive": DAU_BACKFILL_FROM_ARCHIVE,
    "latest_committed_offsets": LATEST_COMMITTED_OFFSETS,
    "offset_commit_anomalies": OFFSET_COMMIT_ANOMALIES,
    "consumer_lag": CONSUMER_LAG,
    "read_from_saved_offsets": READ_FROM_SAVED_OFFSETS,
    "save_consumer_offsets": SAVE_CONSUMER_OFFSETS,
    "collection_scan": COLLECTION_SCAN,
    "match_text": MATCH_TEXT,
    "match_value": MATCH_VALUE,
    "term_filter_actor": TERM_FILTER_ACTOR,
    "bool_search_filter": BOOL_SEARCH_FILTER,
    "sort_by_score": SORT_BY_SCORE,
    "paginate": PAGINATE,
    "movie_search": MOVIE_SEARCH,
    "format_hits": FORMAT_HITS,
    "document_put": DOCUMENT_PUT,
}
