"""DuckDB reference queries for the jobs in `groups`."""

from chatpulse.plans import common_sql as sql

_MENTIONS = f"""{sql.MESSAGES}, mentions AS {sql.mentions("messages")}"""

_PAIRS = f"""{_MENTIONS},
posts AS (SELECT DISTINCT seq, group_name FROM mentions),
sized AS (SELECT *, count(*) OVER (PARTITION BY group_name) AS size FROM posts),
pairs AS (
    SELECT a.group_name AS group_a, b.group_name AS group_b, count(*) AS together,
        a.size AS messages_a, b.size AS messages_b,
        together / (messages_a + messages_b - together) AS overlap
    FROM sized AS a JOIN sized AS b ON a.seq = b.seq AND a.group_name < b.group_name
    GROUP BY group_a, group_b, messages_a, messages_b
)"""

TOP_GROUPS = f"""
WITH {_MENTIONS}
SELECT window_start_ms, window_end_ms,
    (row_number() OVER (PARTITION BY window_start_ms ORDER BY count DESC, series))::INT AS rank,
    series AS group_name, count,
    (sum(count) OVER (PARTITION BY window_start_ms))::BIGINT AS window_mentions
FROM ({sql.counts("mentions", "group_name", 10_000)}) QUALIFY rank <= 3
"""

RISING_GROUPS = f"""
WITH {_MENTIONS},
minutes AS ({sql.counts("mentions", "group_name", 60_000, 60_000)}),
gains AS (
    SELECT now.window_start_ms AS minute_start_ms, now.series AS group_name, now.count,
        coalesce(earlier.count, 0) AS previous_count, now.count - previous_count AS gain
    FROM minutes AS now LEFT JOIN minutes AS earlier
        ON earlier.series = now.series AND earlier.window_end_ms = now.window_start_ms
)
SELECT minute_start_ms,
    (row_number() OVER (PARTITION BY minute_start_ms ORDER BY gain DESC, group_name))::INT AS rank,
    group_name, count, previous_count, gain
FROM gains WHERE gain > 0 QUALIFY rank <= 3
"""

GROUP_TOP_SENDERS = f"""
WITH {_MENTIONS},
counts AS (
    SELECT group_name, timestamp_ms // 86400000 * 86400000 AS day_start_ms, sender,
        count(*) AS mentions
    FROM mentions GROUP BY ALL
),
shares AS (
    SELECT *, mentions / sum(mentions) OVER (PARTITION BY group_name, day_start_ms) AS share
    FROM counts
)
SELECT group_name, day_start_ms,
    (row_number() OVER (PARTITION BY group_name, day_start_ms ORDER BY mentions DESC, sender))::INT
        AS rank,
    sender, mentions, share
FROM shares WHERE sender IS NOT NULL QUALIFY rank <= 3
"""

GROUP_ACTIVE_USERS = f"""
WITH {_MENTIONS}, posts AS (SELECT DISTINCT seq, sender, timestamp_ms, group_name FROM mentions)
{sql.counts(sql.burst_starts("posts", "group_name, sender"), "group_name")}
"""

GROUP_CO_MENTIONS = f"WITH {_PAIRS} SELECT * FROM pairs"

GROUP_CLUSTERS = f"""
WITH RECURSIVE {_PAIRS},
links AS (
    SELECT unnest([group_a, group_b]) AS here, unnest([group_b, group_a]) AS there
    FROM pairs WHERE together >= 2 AND 20 * together >= messages_a + messages_b - together
),
reached(group_name, other) AS (
    SELECT DISTINCT group_name, group_name FROM posts
    UNION
    SELECT group_name, there FROM reached JOIN links ON here = other
)
SELECT group_name, min(other) AS cluster_name, count(*) AS cluster_size FROM reached GROUP BY ALL
"""
