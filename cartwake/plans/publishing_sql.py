"""DuckDB SQL reference queries for the `publishing` plans."""

from cartwake.plans.common_sql import (
    EVENTS,
    MESSAGES,
    TOPIC_LIST,
    format_iso_timestamp_sql,
)

_TIMESTAMPED_ACTIONS = """
WITH stamped AS (
    SELECT * REPLACE (coalesce(value, 'Home Page engagement - ' || page_title) AS value),
        coalesce(make_timestamp(epoch_us(acted_at)), TIMESTAMP '2025-11-04') AS shopping_timestamp
    FROM shopper_actions
)"""

_PAYLOAD_COLUMNS = f"""
json_object(
    'shopping_timestamp', {format_iso_timestamp_sql("shopping_timestamp")}, 'action_type', action_type,
    'target', target, 'value', value, 'url', url
)::VARCHAR AS payload,
{format_iso_timestamp_sql("shopping_timestamp")} AS time_text, action_type, target, value, url"""

PUBLISHED_EVENTS = (
    f"{_TIMESTAMPED_ACTIONS} SELECT action_id, topic, {_PAYLOAD_COLUMNS} FROM stamped"
)

PUBLISHED_COUNTS = f"""{_TIMESTAMPED_ACTIONS},
consumed AS (FROM stamped WHERE topic IN {TOPIC_LIST})
SELECT 'window' AS kind, date_trunc('minute', shopping_timestamp) AS window_start,
    action_type AS label, count(*) AS event_count
FROM consumed
WHERE window_start + INTERVAL 2 MINUTE <= (SELECT max(shopping_timestamp) FROM consumed)
GROUP BY ALL
UNION ALL SELECT 'topic', NULL, topic, count(*) FROM consumed GROUP BY topic"""

OUTPUTS_BY_WAVE = f"""{_TIMESTAMPED_ACTIONS},
consumed AS (
    SELECT *, CASE WHEN shopping_timestamp < '2025-11-01 12:00:00' THEN 1
        WHEN shopping_timestamp < '2025-11-02 18:24:30' THEN 2 ELSE 3 END AS wave
    FROM stamped WHERE topic IN {TOPIC_LIST}
), so_far AS (SELECT *, unnest(range(wave, 4))::INT AS wave_no FROM consumed
), reached AS (SELECT wave_no, max(shopping_timestamp) AS latest FROM so_far GROUP BY ALL
), minutes AS (
    SELECT date_trunc('minute', shopping_timestamp) AS window_start, action_type AS label,
        count(*) AS event_count
    FROM consumed GROUP BY ALL
), closed AS (
    SELECT min(wave_no) AS wave_no, minutes.*
    FROM minutes JOIN reached ON window_start + INTERVAL 2 MINUTE <= latest GROUP BY ALL
)
SELECT unnest(['collection', 'metrics']) AS sink, * FROM closed
UNION ALL SELECT 'counters', wave_no, NULL, topic, count(*) FROM so_far GROUP BY wave_no, topic"""

NORMALIZED_PAYLOADS = f"""{EVENTS}
SELECT topic, msg_partition, msg_offset, {_PAYLOAD_COLUMNS}
FROM once WHERE shopping_timestamp IS NOT NULL"""

REPLAY_COPY = f"""{MESSAGES}
SELECT topic || '.replay' AS topic, msg_partition,
    row_number() OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - 1 AS new_offset,
    msg_offset AS source_offset, lower(hex(msg_key)) AS key_hex,
    octet_length(msg_value) AS value_bytes, sha256(msg_value) AS value_sha256
FROM messages"""
