"""DuckDB reference queries for the `metrics` jobs."""

from chatpulse.plans import common_sql as sql

MESSAGE_RATE = f"""WITH {sql.MESSAGES} {sql.counts("messages", "'message'")}"""

GROUP_TRENDS = f"""
WITH {sql.MESSAGES} {sql.counts(sql.mentions("messages"), "group_name", 10_000)}
"""

ACTIVE_USERS = (
    f"""WITH {sql.MESSAGES} {sql.counts(sql.burst_starts("messages"), "'user'")}"""
)

BACKFILL_ALL_METRICS = f"""
WITH {sql.MESSAGES}
SELECT *, series || '@' || window_start_ms || '->' || window_end_ms AS record_key
FROM {sql.metric_counts("messages", users=sql.burst_starts("messages"))}
"""

WINDOWED_COUNT_BY_KEY = f"""
WITH {sql.MESSAGES}, in_rooms AS (SELECT * FROM messages WHERE topic IS NOT NULL)
{sql.counts("in_rooms", "topic", 300_000, 120_000)}
"""

ASSIGN_EVENT_TIME = """
SELECT seq, epoch_ms(timestamp_ms) AS event_time, event_time::DATE AS event_date
FROM chat_messages WHERE timestamp_ms BETWEEN 0 AND 253402300799999
"""

GROUP_FANOUT = f"""
WITH {sql.MESSAGES}
SELECT seq, (generate_subscripts(topics, 1) - 1)::INT AS position, unnest(topics) AS group_name,
    sender, timestamp_ms
FROM messages
"""

MESSAGE_RATE_CHANGELOG = f"""
WITH {sql.MESSAGES}
SELECT seq, window_start_ms, window_end_ms,
    row_number() OVER (PARTITION BY window_start_ms ORDER BY seq) AS count
FROM {sql.windows("messages")}
"""

GROUP_TRENDS_CHANGELOG = f"""
WITH {sql.MESSAGES}
SELECT seq, position, {sql.RECORD} FROM (
    SELECT *, group_name AS series,
        row_number() OVER (PARTITION BY group_name, window_start_ms ORDER BY seq, position) AS count
    FROM {sql.windows(sql.mentions("messages"), 10_000)}
)
"""
