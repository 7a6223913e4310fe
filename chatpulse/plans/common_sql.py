"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

Each `<module>_sql.py` holds the reference queries for the jobs in `<module>.py`, over views named
after the input tables. The queries favour readability over speed; tests compare job output against
them. The constants below are common table expressions, except `RECORD`, a select list.
"""

MESSAGES = "messages AS (SELECT * FROM chat_messages WHERE timestamp_ms >= 0)"

# DuckDB reformats floats, so this matches the decoder except for floats in string fields.
DECODED = r"""
texts AS (SELECT *, try(decode(payload)) AS text FROM chat_records),
objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') AND NOT regexp_matches(
        regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
    ) THEN text END AS object
    FROM texts
),
members AS (
    SELECT partition_id, record_offset,
        bool_or(key NOT IN ('sender', 'content', 'timestamp', 'topics', 'topic')) AS has_unknown,
        arg_max_null(value, id) FILTER (key = 'sender') AS sender_json,
        arg_max_null(value, id) FILTER (key = 'content') AS content_json,
        arg_max_null(value, id) FILTER (key = 'timestamp') AS time_json,
        arg_max_null(value, id) FILTER (key = 'topics') AS topics_json,
        arg_max_null(value, id) FILTER (key = 'topic') AS topic_json
    FROM objects, json_each(object)
    GROUP BY ALL
),
typed AS (
    SELECT *, coalesce(json_type(time_json), 'NULL') AS time_type,
        CASE WHEN time_type = 'NULL' THEN 0
            WHEN regexp_full_match(time_json ->> '$', '-?[0-9]+')
                THEN try_cast(time_json ->> '$' AS BIGINT)
            WHEN time_type = 'DOUBLE' THEN try_cast(trunc(time_json::DOUBLE) AS BIGINT)
        END AS time_value
    FROM objects LEFT JOIN members USING (partition_id, record_offset)
),
judged AS (
    SELECT *, CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN object IS NULL THEN 'malformed'
        WHEN has_unknown THEN 'unknown_field'
        WHEN time_value IS NULL OR json_type(topics_json) NOT IN ('ARRAY', 'NULL') OR list_has_any(
            list_concat(
                [json_type(sender_json), json_type(content_json), json_type(topic_json)],
                json_type(topics_json, '$[*]')
            ),
            ['OBJECT', 'ARRAY']
        ) THEN 'wrong_type'
    END AS error
    FROM typed
),
decoded AS (
    SELECT partition_id, record_offset, epoch_us(broker_time) // 1000 AS broker_ms, error,
        CASE WHEN error IS NULL THEN sender_json ->> '$' END AS sender,
        CASE WHEN error IS NULL THEN content_json ->> '$' END AS content,
        CASE WHEN error IS NULL THEN time_value END AS timestamp_ms,
        CASE WHEN error IS NULL AND json_type(topics_json) = 'ARRAY'
            THEN topics_json ->> '$[*]' END AS topics,
        CASE WHEN error IS NULL THEN topic_json ->> '$' END AS topic,
        CASE WHEN error IS NULL THEN time_type END AS time_type
    FROM judged
)"""

LOGGED = f"{DECODED},\nlogged AS (SELECT * FROM decoded WHERE timestamp_ms >= 0)"

UPDATES = r"""
updates AS (
    SELECT DISTINCT metric_topic, record_key, update_seq,
        record_value::BIGINT AS value, epoch_us(broker_time) // 1000 AS updated_ms,
        regexp_extract(record_key, '(?s)^(.*)@(\d+)->(\d+)$', ['series', 'first', 'last']) AS parts
    FROM metric_updates
    WHERE regexp_full_match(record_key, '(?s).*@\d{1,18}->\d{1,18}')
        AND regexp_full_match(record_value, '\d{1,18}')
)"""

RECORD = (
    "series || '@' || window_start_ms || '->' || window_end_ms AS record_key, "
    "count::VARCHAR AS record_value"
)


def mentions(source: str) -> str:
    """Build a subquery that explodes `topics` into one row per non-null `group_name`."""
    return f"""(
    SELECT * FROM (
        SELECT *, unnest(topics) AS group_name,
            (generate_subscripts(topics, 1) - 1)::INT AS position
        FROM {source}
    ) WHERE group_name IS NOT NULL)"""


def windows(source: str, size_ms: int = 60_000, slide_ms: int = 10_000) -> str:
    """Build a subquery that emits each row of `source` once per sliding window containing it."""
    return f"""(
    SELECT * EXCLUDE (back),
        (timestamp_ms // {slide_ms} - back) * {slide_ms} AS window_start_ms,
        window_start_ms + {size_ms} AS window_end_ms
    FROM (SELECT *, unnest(range({size_ms // slide_ms + 1})) AS back FROM {source})
    WHERE window_start_ms >= 0 AND timestamp_ms < window_end_ms)"""


def with_pause(source: str, per: str = "sender") -> str:
    """Build a subquery that adds the gap since a sender's previous message (null if anonymous)."""
    return f"""(
    SELECT *, CASE WHEN sender IS NOT NULL THEN
        timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY {per} ORDER BY timestamp_ms)
    END AS pause_ms FROM {source})"""


def burst_starts(source: str, per: str = "sender") -> str:
    """Build a subquery that selects the first row of each burst by event time."""
    return f"(SELECT * FROM {with_pause(source, per)} WHERE pause_ms IS NULL OR pause_ms > 30000)"


def with_stream_time(source: str, order_by: str = "seq", per: str = "NULL") -> str:
    """Build a subquery that adds stream time, the running maximum of event time."""
    return f"""(
    SELECT *, max(timestamp_ms) OVER (PARTITION BY {per} ORDER BY {order_by}) AS stream_time_ms
    FROM {source})"""


def with_match(source: str, order_by: str = "seq", per: str | None = None) -> str:
    """Build a subquery that flags whether an earlier dedup match is still within retention.

    The flag, `is_remembered`, is null if there is no earlier match.
    """
    partition_filter = f"AND seen.{per} = judged.{per}" if per else ""
    return f"""(
    SELECT *, (
        SELECT max(seen.timestamp_ms) FROM {source} AS seen
        WHERE seen.sender = judged.sender AND seen.{order_by} < judged.{order_by} {partition_filter}
            AND abs(seen.timestamp_ms - judged.timestamp_ms) <= 30000
    ) >= stream_time_ms - 60000 AS is_remembered
    FROM {with_stream_time(source, order_by, per or "NULL")} AS judged)"""


def counts(
    source: str, series_expr: str, size_ms: int = 60_000, slide_ms: int = 10_000
) -> str:
    """Build a query that counts the rows of `source` by window and `series_expr`."""
    return f"""
    SELECT {series_expr} AS series, window_start_ms, window_end_ms, count(*) AS count
    FROM {windows(source, size_ms, slide_ms)} GROUP BY ALL"""


def metric_counts(source: str, users: str | None = None) -> str:
    """Build a subquery that unions the message and group counts of `source`.

    If `users` is given, active user counts are computed from that relation and included.
    """
    queries_by_topic = {
        "messages-per-60s": counts(source, "'message'"),
        "groups-messages-per-10s": counts(mentions(source), "group_name", 10_000),
    }
    if users:
        queries_by_topic["active-users-10s"] = counts(users, "'user'")
    selects = [
        f"SELECT '{topic}' AS metric_topic, * FROM ({sql})"
        for topic, sql in queries_by_topic.items()
    ]
    return f"({' UNION ALL '.join(selects)})"
