"""DuckDB SQL equivalents of the `consuming` plans."""

from cartwake.plans.common_sql import EVENTS, COMMITTED_OFFSETS

DECODED_EVENTS = f"""{EVENTS}
SELECT topic, msg_partition, msg_offset, shopping_timestamp, action_type, target, value, url
FROM shop_events"""

LOG_ENTRIES = f"""{EVENTS}
SELECT topic, msg_partition, msg_offset, concat_ws(
    chr(10), '', '--- Event from topic: ' || topic || ' ---',
    rpad('Shopping_Timestamp', 22, ' ') || ': ' || coalesce(time_text, 'None'),
    rpad('Action_Type', 13, ' ') || ': ' || coalesce(action_type, 'None'),
    rpad('Target', 13, ' ') || ': ' || coalesce(target, 'None'),
    rpad('Value', 13, ' ') || ': ' || coalesce(value, 'None'),
    rpad('URL', 13, ' ') || ': ' || coalesce(url, 'None')
) AS entry
FROM shop_events WHERE object IS NOT NULL"""

ARCHIVE_SUMMARY = f"""{EVENTS}
SELECT shopping_timestamp::DATE AS event_date, topic, count(*) AS message_count,
    min(shopping_timestamp) AS first_event, max(shopping_timestamp) AS last_event
FROM once GROUP BY ALL"""

DISTINCT_EVENTS = f"""{EVENTS}
SELECT DISTINCT topic, visitor, shopping_timestamp, action_type, target, value, url FROM timed"""

UNREAD_EVENTS = f"""{EVENTS}, {COMMITTED_OFFSETS}
SELECT topic, msg_partition, msg_offset, shopping_timestamp, action_type,
    if(next_offset IS NULL, 'earliest', 'commit') AS started_from
FROM once LEFT JOIN (FROM positions WHERE group_name = 'event_log') USING (topic, msg_partition)
WHERE coalesce(msg_offset >= next_offset, true)"""
