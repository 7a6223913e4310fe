"""DuckDB reference queries that recompute the results of the `backfill` jobs from scratch."""

from chatpulse.plans import common_sql as sql

_MERGED = """
missed AS (SELECT DISTINCT * FROM chat_backfill ANTI JOIN chat_messages USING (seq)),
merged AS (
    SELECT *, 'archive' AS origin FROM chat_messages UNION ALL SELECT *, 'backfill' FROM missed
),
countable AS (SELECT * FROM merged WHERE timestamp_ms >= 0)"""

MERGE_BACKFILL = f"WITH {_MERGED} SELECT * FROM merged"

MERGE_BACKFILL_COUNTS = f"""
WITH {_MERGED}
SELECT total.*, coalesce(new.count, 0) AS added
FROM {sql.metric_counts("countable")} AS total
LEFT JOIN {sql.metric_counts("(FROM countable WHERE origin = 'backfill')")} AS new
    USING (metric_topic, series, window_start_ms)
"""

REPAIR_ACTIVE_USERS = f"""
WITH {sql.MESSAGES}, {_MERGED},
old AS ({sql.counts(sql.burst_starts("messages"), "'user'")}),
new AS ({sql.counts(sql.burst_starts("countable"), "'user'")})
SELECT window_start_ms, window_end_ms, coalesce(old.count, 0) AS old_count,
    coalesce(new.count, 0) AS new_count
FROM old FULL JOIN new USING (window_start_ms, window_end_ms)
WHERE old_count <> new_count
"""
