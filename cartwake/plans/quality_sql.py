"""DuckDB SQL reference queries for the `quality` plans."""

from cartwake.model import EVENT_FIELDS
from cartwake.plans.common_sql import ACTION_LIST, EVENTS, TOPIC_LIST

_VOLUME_AGGREGATES = """
count(*) AS message_count, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen"""

VALIDATION_RESULTS = f"""{EVENTS}
SELECT DISTINCT topic, msg_partition, msg_offset,
    CASE
        WHEN topic NOT IN {TOPIC_LIST} THEN 'unknown_topic'
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN NOT is_utf8 THEN 'bad_encoding'
        WHEN object IS NULL THEN 'not_object'
        WHEN time_text IS NULL THEN 'no_time'
        WHEN shopping_timestamp IS NULL THEN 'bad_time'
        WHEN action_type IN {ACTION_LIST} THEN 'ok'
        ELSE 'unknown_action'
    END AS verdict,
    if(verdict = 'ok', 'accepted', 'quarantine') AS destination
FROM decoded"""

STRICT_READER_FAILURES = f"""{EVENTS},
judged AS (
    SELECT *, object IS NULL OR NOT is_utf8 AS halts,
        bool_or(halts) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS halted
    FROM once
)
SELECT topic, msg_partition, min(msg_offset) FILTER (halts) AS stop_offset,
    count(*) FILTER (NOT halted) AS messages_read, count(*) FILTER (halted) AS messages_blocked,
    count(*) FILTER (halts) AS bad_messages
FROM judged GROUP BY ALL"""

UNDECLARED_VALUES = f"""{EVENTS}
SELECT 'topic' AS field_name, topic AS found_value, {_VOLUME_AGGREGATES}
FROM (SELECT DISTINCT topic, msg_partition, msg_offset, msg_timestamp FROM decoded)
WHERE topic NOT IN {TOPIC_LIST} GROUP BY topic
UNION ALL SELECT 'action_type', action_type, {_VOLUME_AGGREGATES}
FROM once WHERE action_type NOT IN {ACTION_LIST} GROUP BY action_type"""

SCHEMA_DRIFT = f"""{EVENTS},
keyed AS (SELECT *, unnest(list_distinct(field_names)) AS field_name FROM once),
typed AS (
    SELECT *, json_type(
        list_reverse(field_values)[list_position(list_reverse(field_names), field_name)]
    ) AS kind
    FROM keyed
)
SELECT topic, field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    field_name IN {EVENT_FIELDS} AS declared, {_VOLUME_AGGREGATES}
FROM typed GROUP BY ALL"""
