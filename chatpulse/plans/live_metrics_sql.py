"""DuckDB reference queries for the final values published by the `live_metrics` jobs."""

from chatpulse.plans import common_sql as sql

_DEDUPLICATED = f"""(
    SELECT * FROM {sql.with_match("logged", "record_offset", per="partition_id")}
    WHERE is_remembered IS NOT true)"""

STREAM_MESSAGE_RATE = f"""
WITH {sql.LOGGED} SELECT {sql.RECORD} FROM ({sql.counts("logged", "'message'")})
"""

STREAM_GROUP_TRENDS = f"""
WITH {sql.LOGGED}
SELECT {sql.RECORD} FROM ({sql.counts(sql.mentions("logged"), "group_name", 10_000)})
"""

STREAM_ACTIVE_USERS = f"""
WITH {sql.LOGGED} SELECT {sql.RECORD} FROM ({sql.counts(_DEDUPLICATED, "'user'")})
"""

STREAM_ALL_METRICS = f"""
WITH {sql.LOGGED}
SELECT metric_topic, {sql.RECORD} FROM {sql.metric_counts("logged", users=_DEDUPLICATED)}
"""

STREAM_METRICS_FROM_LANDED = STREAM_ALL_METRICS

STREAM_RESTART_RECOVERY = f"""
WITH {sql.MESSAGES},
firsts AS (SELECT * FROM {sql.with_match("messages")} WHERE is_remembered IS NULL)
SELECT * FROM {sql.metric_counts("messages", users="firsts")}
"""

STREAM_RATE_WITHOUT_RESENDS = f"""
WITH {sql.MESSAGES}, different AS (SELECT DISTINCT * EXCLUDE (seq) FROM messages)
SELECT * EXCLUDE (series) FROM ({sql.counts("different", "'message'")})
"""
