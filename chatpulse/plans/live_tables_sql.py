"""DuckDB reference queries for the final tables produced by the `live_tables` jobs."""

from chatpulse.plans import common_sql as sql
from chatpulse.plans import dedup_sql

STREAM_INGEST_MESSAGES = f"""
WITH {sql.DECODED}
SELECT partition_id,
    CASE WHEN error IS NOT NULL THEN 'invalid' WHEN timestamp_ms < 0 THEN 'negative_time'
        ELSE 'stored' END AS outcome,
    count(*) AS records, min(record_offset) AS first_offset, max(record_offset) AS last_offset,
    max(timestamp_ms) AS max_timestamp_ms,
    (sum(coalesce(list_count(topics), 0)) FILTER (error IS NULL))::BIGINT AS mentions
FROM decoded GROUP BY ALL
"""

STREAM_BOOTSTRAP_FROM_ARCHIVE = f"""
WITH {sql.MESSAGES}, {sql.LOGGED},
all_time AS (SELECT * FROM messages UNION ALL BY NAME SELECT * FROM logged)
SELECT * FROM {sql.metric_counts("all_time")}
"""

STREAM_METRIC_UPSERT = f"""
WITH {sql.UPDATES}
SELECT metric_topic, record_key, value AS count, update_seq, updated_ms FROM updates
QUALIFY update_seq = max(update_seq) OVER (PARTITION BY metric_topic, record_key)
"""

STREAM_GROUP_LEADERBOARD = f"""
WITH {sql.MESSAGES}
SELECT window_start_ms AS hour_start_ms,
    (row_number() OVER (PARTITION BY window_start_ms ORDER BY count DESC, series))::INT AS rank,
    series AS group_name, count
FROM ({sql.counts(sql.mentions("messages"), "group_name", 3_600_000, 3_600_000)})
QUALIFY rank <= 10
"""

STREAM_SENDER_BURSTS = (
    f"SELECT sender, start_ms, end_ms, messages FROM ({dedup_sql.SENDER_BURSTS})"
)

STREAM_SENDER_DEDUP = f"""
WITH {sql.MESSAGES}
SELECT seq, sender, content, timestamp_ms, topics, topic
FROM {sql.with_match("messages")} WHERE is_remembered IS NULL
"""

STREAM_FINAL_GROUP_COUNTS = f"""
WITH {sql.MESSAGES}, mentions AS {sql.mentions("messages")}
SELECT * FROM ({sql.counts("mentions", "group_name", 10_000)})
WHERE window_end_ms + 86390000 <= (SELECT max(timestamp_ms) FROM mentions)
"""

STREAM_FLOOD_ALERTS = f"""
WITH {sql.MESSAGES}
SELECT series AS sender, * EXCLUDE (series) FROM ({sql.counts("messages", "sender")})
WHERE series IS NOT NULL AND count >= 20
"""

REPLAY_JSON_FILES = f"""
WITH {sql.MESSAGES}
SELECT window_start_ms, window_end_ms, count(*) AS messages,
    count(*) FILTER (sender IS NULL) AS anonymous,
    coalesce(sum(list_count(topics)), 0)::BIGINT AS mentions,
    coalesce(sum(strlen(content)), 0)::BIGINT AS content_bytes
FROM {sql.windows("messages")} GROUP BY ALL
"""
