"""DuckDB reference queries for the `traffic` jobs."""

from chatpulse.plans import common_sql as sql

_MENTION_TOTAL = "coalesce(sum(list_count(topics)), 0)::BIGINT"
_BURST_STARTS = "count(*) FILTER (pause_ms IS NULL OR pause_ms > 30000)"

WINDOW_DASHBOARD = f"""
WITH {sql.MESSAGES},
totals AS (
    SELECT window_start_ms, window_end_ms, count(*) AS messages, {_BURST_STARTS} AS active_users,
        {_MENTION_TOTAL} AS mentions
    FROM {sql.windows(sql.with_pause("messages"))} GROUP BY ALL
),
leaders AS (
    SELECT * FROM ({sql.counts(sql.mentions("messages"), "group_name")})
    QUALIFY row_number() OVER (PARTITION BY window_start_ms ORDER BY count DESC, series) = 1
)
SELECT totals.*, series AS top_group, coalesce(count, 0) AS top_mentions
FROM totals LEFT JOIN leaders USING (window_start_ms)
"""

METRIC_ROLLUPS = f"""
WITH {sql.MESSAGES}
SELECT grain, timestamp_ms // length_ms * length_ms AS period_start_ms, count(*) AS messages,
    {_BURST_STARTS} AS burst_starts, count(DISTINCT sender) AS senders, {_MENTION_TOTAL} AS mentions
FROM (
    SELECT *, unnest(['minute', 'hour', 'day']) AS grain,
        unnest([60000, 3600000, 86400000]) AS length_ms
    FROM {sql.with_pause("messages")}
)
GROUP BY ALL
"""

DENSE_MESSAGE_RATE = f"""
WITH {sql.MESSAGES},
days AS (SELECT DISTINCT timestamp_ms // 86400000 * 86400000 AS day_ms FROM messages),
grid AS (
    SELECT window_start_ms, window_start_ms + 60000 AS window_end_ms
    FROM (SELECT unnest(range(day_ms, day_ms + 86400000, 10000)) AS window_start_ms FROM days)
)
SELECT grid.*, coalesce(count, 0) AS count, grid.window_end_ms - timestamp_ms AS idle_ms
FROM grid
LEFT JOIN ({sql.counts("messages", "'message'")}) USING (window_start_ms)
ASOF LEFT JOIN messages ON grid.window_end_ms > timestamp_ms
"""

MESSAGE_RATE_SPIKES = f"""
WITH {sql.MESSAGES},
baselines AS (
    SELECT window_start_ms AS minute_start_ms, count, sum(count) OVER hour_before AS total,
        60 * sum(count * count) OVER hour_before - total * total AS scaled_variance
    FROM ({sql.counts("messages", "'message'", 60_000, 60_000)})
    WINDOW hour_before AS (ORDER BY window_start_ms RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING)
)
SELECT minute_start_ms, count, total / 60 AS baseline_mean,
    sqrt(scaled_variance) / 60 AS baseline_stddev
FROM baselines
WHERE 60 * count > total AND (60 * count - total) * (60 * count - total) > 9 * scaled_variance
"""

DISTINCT_SENDERS = f"""
WITH {sql.MESSAGES}
SELECT window_start_ms, window_end_ms, count(DISTINCT sender) AS senders,
    count(*) FILTER (sender IS NULL) AS anonymous
FROM {sql.windows("messages")} GROUP BY ALL
"""

PEAK_CONCURRENT_SENDERS = f"""
WITH {sql.MESSAGES},
named AS (SELECT sender, timestamp_ms FROM messages WHERE sender IS NOT NULL),
moments AS (
    SELECT DISTINCT unnest([timestamp_ms, (timestamp_ms // 3600000 + 1) * 3600000]) AS at_ms
    FROM named
),
presence AS (
    SELECT at_ms, count(DISTINCT sender) AS present
    FROM moments JOIN named ON timestamp_ms <= at_ms AND at_ms < timestamp_ms + 60000
    GROUP BY ALL
)
SELECT at_ms // 3600000 * 3600000 AS hour_start_ms, max(present) AS peak,
    first(at_ms ORDER BY present DESC, at_ms) AS peak_at_ms
FROM presence GROUP BY ALL
"""

SENDER_RETENTION = f"""
WITH {sql.MESSAGES},
active AS (
    SELECT DISTINCT sender, timestamp_ms // 86400000 AS day FROM messages WHERE sender IS NOT NULL
),
cohorts AS (
    SELECT sender, min(day) AS cohort, count(*) OVER (PARTITION BY min(day)) AS cohort_size
    FROM active GROUP BY sender
)
SELECT cohort * 86400000 AS cohort_day_ms, day - cohort AS days_since, count(*) AS senders,
    cohort_size, senders / cohort_size AS retention
FROM active JOIN cohorts USING (sender) GROUP BY cohort, day, cohort_size
"""
