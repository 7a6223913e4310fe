"""DuckDB reference queries for the jobs in `corrections`, using full recomputation."""

from chatpulse.plans import common_sql as sql

ERASE_SENDERS = f"""
WITH {sql.MESSAGES},
remaining AS (FROM messages WHERE sender IS NULL OR sender NOT IN ('relay-bot', 'guest'))
SELECT new.*, old.count - new.count AS removed
FROM {sql.metric_counts("remaining", users=sql.burst_starts("remaining"))} AS new
JOIN {sql.metric_counts("messages", users=sql.burst_starts("messages"))} AS old
    USING (metric_topic, series, window_start_ms)
"""

REDRIVE_QUARANTINE = f"""
WITH {sql.DECODED},
repaired AS (
    SELECT *, if(json_type(topics_json) = 'VARCHAR', json_array(topics_json), topics_json) AS listed
    FROM judged WHERE object IS NOT NULL AND time_value >= 0
),
readable AS (
    SELECT error, time_value AS timestamp_ms, listed ->> '$[*]' AS topics
    FROM repaired
    WHERE coalesce(json_type(listed), 'NULL') IN ('ARRAY', 'NULL') AND NOT list_has_any(
        list_concat(
            [json_type(sender_json), json_type(content_json), json_type(topic_json)],
            json_type(listed, '$[*]')
        ),
        ['OBJECT', 'ARRAY']
    )
)
SELECT total.*, new.count AS recovered
FROM {sql.metric_counts("readable")} AS total
JOIN {sql.metric_counts("(FROM readable WHERE error IS NOT NULL)")} AS new
    USING (metric_topic, series, window_start_ms)
"""
