"""DuckDB reference queries for the jobs in `ingest`."""

from chatpulse.plans import common_sql as sql

INGEST_MESSAGES = (
    f"WITH {sql.DECODED} SELECT * EXCLUDE (broker_ms, time_type) FROM decoded"
)

INGEST_UNTIL_FIRST_ERROR = f"""
WITH {sql.DECODED},
stopped AS (
    SELECT *, min(record_offset) FILTER (error IS NOT NULL) OVER (PARTITION BY partition_id)
        AS stop_offset
    FROM decoded
)
SELECT partition_id, stop_offset,
    count(*) FILTER (stop_offset IS NULL OR record_offset < stop_offset) AS ingested,
    count(*) FILTER (record_offset >= stop_offset) AS blocked,
    count(error) AS invalid
FROM stopped GROUP BY ALL
"""

EXPORT_MESSAGES_JSON = """
SELECT seq, json_object(
    'sender', sender, 'content', content, 'timestamp', timestamp_ms,
    'topics', topics, 'topic', topic
)::VARCHAR AS payload
FROM chat_messages
"""

PAYLOAD_QUALITY_REPORT = f"""
WITH {sql.DECODED}
SELECT broker_ms // 3600000 * 3600000 AS hour_start_ms, count(*) AS records,
    count(error) AS invalid,
    count(*) FILTER (time_type = 'NULL') AS default_time,
    count(*) FILTER (time_type = 'VARCHAR') AS quoted_time,
    count(*) FILTER (timestamp_ms < 0) AS negative_time,
    count(*) FILTER (timestamp_ms > broker_ms + 60000) AS future_time,
    count(*) FILTER (error IS NULL AND sender IS NULL) AS null_sender,
    count(*) FILTER (error IS NULL AND topics IS NULL) AS null_topics
FROM decoded GROUP BY ALL
"""

SENDER_CLOCK_FAULTS = f"""
WITH {sql.LOGGED}
SELECT sender, count(*) AS messages, count(*) FILTER (timestamp_ms - broker_ms > 60000) AS ahead,
    count(*) FILTER (broker_ms - timestamp_ms > 86400000) AS behind,
    max(timestamp_ms - broker_ms) AS max_lead_ms
FROM logged WHERE sender IS NOT NULL GROUP BY ALL HAVING ahead + behind > 0
"""

PARTITION_DEDUP_OVERCOUNT = f"""
WITH {sql.LOGGED},
apart AS ({sql.counts(sql.burst_starts("logged", "partition_id, sender"), "'user'")}),
together AS ({sql.counts(sql.burst_starts("logged"), "'user'")})
SELECT window_start_ms, window_end_ms, apart.count AS partition_count,
    coalesce(together.count, 0) AS global_count
FROM apart LEFT JOIN together USING (window_start_ms, window_end_ms)
"""
