"""DuckDB reference queries for the jobs in `consumers`."""

from chatpulse.plans import common_sql as sql

_COMMITTED_OFFSETS = """
positions AS (
    SELECT metric_topic, partition_id, arg_max(next_offset, commit_seq) AS next_offset
    FROM offset_commits GROUP BY ALL
)"""
_IS_UNREAD = "next_offset IS NULL OR record_offset >= next_offset"

CONSUMER_LAG = f"""
WITH {_COMMITTED_OFFSETS},
per_job AS (
    SELECT *, epoch_us(broker_time) // 1000 AS broker_ms,
        unnest(['messages-per-60s', 'groups-messages-per-10s', 'active-users-10s']) AS metric_topic
    FROM chat_records
)
SELECT metric_topic, partition_id, next_offset, count(*) FILTER ({_IS_UNREAD}) AS unread,
    coalesce(max(broker_ms) - min(broker_ms) FILTER ({_IS_UNREAD}), 0) AS lag_ms
FROM per_job LEFT JOIN positions USING (metric_topic, partition_id)
GROUP BY ALL
"""

RESUME_FROM_COMMITS = f"""
WITH {sql.LOGGED}, {_COMMITTED_OFFSETS},
counted AS (
    SELECT 'messages-per-60s' AS metric_topic, 'message' AS series, * FROM {sql.windows("logged")}
    UNION ALL BY NAME
    SELECT 'groups-messages-per-10s' AS metric_topic, group_name AS series, *
    FROM {sql.windows(sql.mentions("logged"), 10_000)}
)
SELECT metric_topic, series, window_start_ms, window_end_ms, count(*) AS count,
    count(*) FILTER ({_IS_UNREAD}) AS added
FROM counted LEFT JOIN positions USING (metric_topic, partition_id)
GROUP BY ALL HAVING added > 0
"""

COMPACT_METRIC_UPDATES = f"""
WITH {sql.UPDATES}
SELECT metric_topic, record_key, parts.series AS series, parts.first::BIGINT AS window_start_ms,
    parts.last::BIGINT AS window_end_ms, arg_max(value, update_seq) AS count, count(*) AS updates
FROM updates GROUP BY ALL
"""

METRIC_UPDATE_AUDIT = f"""
WITH {sql.UPDATES},
steps AS (
    SELECT *, value - lag(value, 1, 0) OVER (
        PARTITION BY metric_topic, record_key ORDER BY update_seq
    ) AS step
    FROM updates
)
SELECT metric_topic, record_key, count(*) AS updates, count(*) FILTER (step > 1) AS skips,
    count(*) FILTER (step = 0) AS repeats, count(*) FILTER (step < 0) AS setbacks,
    arg_max(value, update_seq) AS last_count, max(value) AS peak_count,
    arg_max(updated_ms - parts.last::BIGINT, update_seq) AS settle_ms
FROM steps GROUP BY ALL
"""

COMMIT_DELAY_REPORT = """
WITH commits AS (
    SELECT *, lead(next_offset) OVER (
        PARTITION BY metric_topic, partition_id ORDER BY commit_seq
    ) AS following_offset
    FROM offset_commits
),
per_job AS (
    SELECT partition_id, record_offset, floor(epoch_us(broker_time) / 1000)::BIGINT AS broker_ms,
        unnest(['messages-per-60s', 'groups-messages-per-10s', 'active-users-10s']) AS metric_topic
    FROM chat_records
),
waits AS (
    SELECT per_job.*,
        floor(epoch_us(arg_min(committed_at, commit_seq)) / 1000)::BIGINT - broker_ms AS wait_ms,
        count(*) FILTER (following_offset <= record_offset) AS reopened
    FROM per_job LEFT JOIN commits ON commits.metric_topic = per_job.metric_topic
        AND commits.partition_id = per_job.partition_id AND next_offset > record_offset
    GROUP BY 1, 2, 3, 4
)
SELECT metric_topic, floor(broker_ms / 3600000)::BIGINT * 3600000 AS hour_start_ms,
    count(*) AS records, count(*) - count(wait_ms) AS never_committed,
    sum(reopened)::BIGINT AS reopenings, avg(wait_ms) AS mean_wait_ms, max(wait_ms) AS max_wait_ms
FROM waits GROUP BY ALL
"""

RECONCILE_PUBLISHED_METRICS = f"""
WITH {sql.UPDATES.replace("metric_updates", "audit_updates")},
audited AS (SELECT * FROM audit_messages WHERE timestamp_ms >= 0),
last_values AS (
    SELECT metric_topic, record_key, arg_max(value, update_seq) AS published
    FROM updates GROUP BY ALL
),
recounts AS (
    SELECT metric_topic, count, {sql.RECORD}
    FROM {sql.metric_counts("audited", users=sql.burst_starts("audited"))}
)
SELECT metric_topic, record_key, published, coalesce(count, 0) AS recounted,
    CASE WHEN published IS NULL THEN 'missing' WHEN count IS NULL THEN 'unexpected'
        WHEN published > count THEN 'high' ELSE 'low' END AS status
FROM last_values FULL JOIN recounts USING (metric_topic, record_key)
WHERE published IS DISTINCT FROM coalesce(count, 0)
"""
