"""Shared CTEs for the DuckDB queries: decoded events and ordered session actions."""

from cartwake.model import ACTIONS, TOPICS

TOPIC_LIST = str(list(TOPICS))
ACTION_LIST = str(list(ACTIONS))

# Matches one hex-encoded multibyte UTF-8 sequence (loosely validated), or else any single byte.
_UTF8_UNIT = "(C[2-9A-F]|D.)[89AB].|E.([89AB].){2}|F[0-4]([89AB].){3}|.."


def decode_utf8_sql(blob: str) -> str:
    """Return SQL that decodes a blob as UTF-8, replacing each invalid byte with U+FFFD."""
    return f"""decode(CASE WHEN encode(decode({blob}, 'replace')) = {blob} THEN {blob}
        ELSE unhex(array_to_string(list_transform(
            regexp_extract_all(hex({blob}), '{_UTF8_UNIT}'),
            lambda unit: if(length(unit) = 2 AND unit >= '80', 'EFBFBD', unit)
        ), '')) END)"""


def _extract_field_sql(key: str) -> str:
    """Return SQL that extracts a key's JSON value, using the last occurrence if duplicated."""
    return (
        f"list_reverse(field_values)[list_position(list_reverse(field_names), '{key}')]"
    )


def _add_page_and_product_sql(table: str) -> str:
    return f"""
    SELECT *, nullif(regexp_extract(url, '^[^?#]*'), '') AS page,
        nullif(regexp_extract(page, '/item/([^/]*)', 1), '') AS product
    FROM {table}"""


# `decoded` holds every log row and `shop_events` filters it to the subscribed topics. `once` is
# `shop_events` deduplicated, `timed` is `shop_events` with a non-null event time, and `minutes`
# counts `timed` per minute and action.
EVENTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT * REPLACE (make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp),
        {decode_utf8_sql("msg_key")} AS visitor, {decode_utf8_sql("msg_value")} AS text
    FROM topic_messages
), checked AS MATERIALIZED (
    SELECT *, encode(text) = msg_value AS is_utf8,
        CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END
            AS object
    FROM texts
), objects AS MATERIALIZED (
    SELECT *, json_keys(object) AS field_names, json_extract(object, '$.*') AS field_values
    FROM checked
), fields AS MATERIALIZED (
    SELECT * EXCLUDE (text),
        {_extract_field_sql("shopping_timestamp")} AS time_json,
        time_json ->> '$' AS time_text,
        {_extract_field_sql("action_type")} ->> '$' AS action_type,
        {_extract_field_sql("target")} ->> '$' AS target,
        {_extract_field_sql("value")} ->> '$' AS value,
        {_extract_field_sql("url")} ->> '$' AS url,
        make_timestamp(CASE
            WHEN json_type(time_json) IN ('BIGINT', 'UBIGINT')
                THEN try(time_text::BIGINT * 1000000)
            WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
                THEN epoch_us(try_cast(time_text AS TIMESTAMPTZ))
            WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\dT[\d:.]+')
                THEN epoch_us(try_cast(time_text AS TIMESTAMP))
        END) AS shopping_timestamp
    FROM objects
), decoded AS ({_add_page_and_product_sql("fields")}
), shop_events AS (FROM decoded WHERE topic IN {TOPIC_LIST}
), once AS (SELECT DISTINCT ON (topic, msg_partition, msg_offset) * FROM shop_events
), timed AS (
    SELECT *, date_trunc('minute', shopping_timestamp) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end
    FROM shop_events WHERE shopping_timestamp IS NOT NULL
), minutes AS (
    SELECT window_start, window_end, action_type, count(*) AS event_count FROM timed GROUP BY ALL
), watermark AS (
    SELECT date_trunc('millisecond', max(shopping_timestamp)) - INTERVAL 1 MINUTE FROM timed
)"""

# `messages` holds the deduplicated raw messages.
MESSAGES = """
WITH messages AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp)
    FROM topic_messages
)"""

# `steps` holds the deduplicated browser actions, each with a 1-based `position` in its session.
STEPS = f"""
WITH RECURSIVE ordered AS (
    SELECT * REPLACE (make_timestamp(epoch_us(acted_at)) AS acted_at),
        row_number() OVER (PARTITION BY session_id ORDER BY step_no, action_id) AS position
    FROM (SELECT DISTINCT * FROM shopper_actions)
), steps AS MATERIALIZED ({_add_page_and_product_sql("ordered")}
)"""

# `positions` holds each consumer group's latest committed offset per partition.
COMMITTED_OFFSETS = """
positions AS (
    SELECT DISTINCT ON (group_name, topic, msg_partition)
        group_name, topic, msg_partition, next_offset
    FROM offset_commits ORDER BY committed_at DESC, commit_id DESC
)"""


def format_iso_timestamp_sql(timestamp_expr: str) -> str:
    return (
        f"replace(strftime({timestamp_expr}, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '')"
    )
