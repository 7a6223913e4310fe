"""DuckDB reference queries for the jobs in `lateness`."""

from chatpulse.plans import common_sql as sql
from chatpulse.plans import metrics_sql

_ACCEPTED_AND_DROPPED = """window_start_ms, window_end_ms,
    count(*) FILTER (window_start_ms + 86400000 > stream_time_ms) AS count,
    count(*) FILTER (window_start_ms + 86400000 <= stream_time_ms) AS dropped"""

LATE_REPLAY_MESSAGE_RATE = f"""
WITH {sql.MESSAGES}
SELECT {_ACCEPTED_AND_DROPPED} FROM {sql.windows(sql.with_stream_time("messages"))} GROUP BY ALL
"""

LATE_REPLAY_GROUP_TRENDS = f"""
WITH {sql.MESSAGES}
SELECT group_name AS series, {_ACCEPTED_AND_DROPPED}
FROM {sql.windows(sql.with_stream_time(sql.mentions("messages")), 10_000)} GROUP BY ALL
"""

LATE_REPLAY_ACTIVE_USERS = f"""
WITH {sql.MESSAGES},
survivors AS (
    SELECT seq, timestamp_ms FROM {sql.with_match("messages")} WHERE is_remembered IS NOT true
)
SELECT {_ACCEPTED_AND_DROPPED} FROM {sql.windows(sql.with_stream_time("survivors"))} GROUP BY ALL
"""

LIVE_ACTIVE_USER_DRIFT = f"""
SELECT window_start_ms, window_end_ms, coalesce(live.count, 0) AS live_count,
    coalesce(batch.count, 0) AS recount
FROM ({LATE_REPLAY_ACTIVE_USERS}) AS live
FULL JOIN ({metrics_sql.ACTIVE_USERS}) AS batch USING (window_start_ms, window_end_ms)
WHERE live_count <> recount
"""

LATE_MESSAGE_AUDIT = f"""
WITH {sql.MESSAGES}
SELECT seq, sender, timestamp_ms, stream_time_ms - timestamp_ms AS lag_ms,
    (count(*) FILTER (window_end_ms <= stream_time_ms - 30000))::INT AS windows_missed,
    count(*)::INT AS windows_total
FROM {sql.windows(sql.with_stream_time("messages"))}
GROUP BY ALL HAVING windows_missed > 0
"""

GRACE_PERIOD_SWEEP = f"""
WITH {sql.MESSAGES},
graces(grace_ms) AS (SELECT unnest([0, 10000, 30000, 60000, 600000, 3600000, 86340000]::BIGINT[])),
misses AS (
    SELECT grace_ms, seq, count(seq) AS held,
        count(*) FILTER (window_end_ms <= stream_time_ms - grace_ms) AS missed
    FROM graces LEFT JOIN {sql.windows(sql.with_stream_time("messages"))} ON true
    GROUP BY ALL
)
SELECT grace_ms, sum(held)::BIGINT AS updates, sum(missed)::BIGINT AS lost_updates,
    count(*) FILTER (missed > 0 AND missed < held) AS partly_lost,
    count(*) FILTER (missed > 0 AND missed = held) AS wholly_lost
FROM misses GROUP BY ALL
"""

STREAM_TIME_JUMPS = f"""
WITH {sql.MESSAGES},
arrivals AS (
    SELECT *, row_number() OVER (ORDER BY seq) AS place, count(*) OVER () AS total,
        timestamp_ms - max(timestamp_ms) OVER (
            ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS jump_ms
    FROM messages
)
SELECT seq, sender, timestamp_ms, jump_ms,
    coalesce(lead(place) OVER (ORDER BY seq), total + 1) - place - 1 AS held_for
FROM arrivals WHERE jump_ms > 0 QUALIFY jump_ms > 60000
"""
