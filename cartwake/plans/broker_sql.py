"""DuckDB reference queries for the `broker` jobs with exact results."""

from cartwake.plans.common_sql import EVENTS, MESSAGES, COMMITTED_OFFSETS, TOPIC_LIST

CONSUMER_LAG = f"""{MESSAGES}, {COMMITTED_OFFSETS},
offered AS (
    SELECT *, unnest((SELECT list(DISTINCT group_name) FROM offset_commits)) AS group_name
    FROM messages WHERE topic IN {TOPIC_LIST}
)
SELECT group_name, topic, msg_partition, next_offset, max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (coalesce(msg_offset >= next_offset, true)) AS messages_behind,
    min(msg_timestamp) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_waiting
FROM offered LEFT JOIN positions USING (group_name, topic, msg_partition) GROUP BY ALL"""

OFFSET_GAPS = f"""{MESSAGES}
SELECT topic, msg_partition, lag(msg_offset) OVER in_order + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count,
    lag(msg_timestamp) OVER in_order AS before_time, msg_timestamp AS after_time
FROM messages WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0"""

PARTITION_LOAD = f"""{MESSAGES},
top_keys AS (
    SELECT DISTINCT ON (topic, msg_partition) topic, msg_partition,
        decode(msg_key) AS top_visitor, count(*) AS sent
    FROM messages WHERE msg_key IS NOT NULL
    GROUP BY topic, msg_partition, msg_key ORDER BY sent DESC, msg_key
)
SELECT topic, msg_partition, count(*) AS message_count,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
    count(*) - count(msg_key) AS unkeyed_count, top_visitor,
    coalesce(sent, 0) AS top_visitor_count
FROM messages LEFT JOIN top_keys USING (topic, msg_partition)
GROUP BY topic, msg_partition, top_visitor, sent"""

SEND_AUDIT = f"""{MESSAGES}
SELECT publisher, topic, count(*) AS send_count, count(error_text) AS failed_count,
    count(msg_timestamp) FILTER (error_text IS NULL) AS delivered_count,
    send_count - failed_count - delivered_count AS missing_count,
    count(*) FILTER (retries > 0) AS retried_count, max(elapsed_ms) AS slowest_ms
FROM (SELECT DISTINCT * FROM send_receipts)
    LEFT JOIN messages USING (topic, msg_partition, msg_offset)
GROUP BY publisher, topic"""

IDLE_PERIODS = f"""{MESSAGES},
arrivals AS (SELECT DISTINCT topic, msg_timestamp FROM messages WHERE topic IN {TOPIC_LIST})
SELECT topic, msg_timestamp AS silent_from,
    coalesce(lead(msg_timestamp) OVER in_order, max(msg_timestamp) OVER ()) AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds,
    lead(msg_timestamp) OVER in_order IS NULL AS ongoing
FROM arrivals WINDOW in_order AS (PARTITION BY topic ORDER BY msg_timestamp)
QUALIFY silent_seconds > 300"""

LATE_EVENT_RATES = f"""{EVENTS},
overdue AS (
    SELECT epoch_us(max(shopping_timestamp) OVER (
        ORDER BY msg_timestamp GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) - epoch_us(window_end) AS micros
    FROM timed
)
SELECT delay_seconds, (SELECT count(*) FROM overdue) AS event_count, count(micros) AS late_count,
    count(micros) / (SELECT nullif(count(*), 0) FROM overdue) AS late_share
FROM (SELECT unnest([0, 10, 60, 300, 3600, 86400]) AS delay_seconds)
    LEFT JOIN overdue ON micros >= delay_seconds::BIGINT * 1000000
GROUP BY delay_seconds"""

OFFSET_REWINDS = """
SELECT commit_id, group_name, topic, msg_partition,
    make_timestamp(epoch_us(committed_at)) AS committed_at,
    lag(next_offset) OVER (
        PARTITION BY group_name, topic, msg_partition ORDER BY committed_at, commit_id
    ) AS from_offset,
    next_offset AS to_offset, from_offset - next_offset AS offsets_rewound
FROM (SELECT DISTINCT * FROM offset_commits)
QUALIFY from_offset IS NOT NULL AND coalesce(offsets_rewound > 0, true)"""

WINDOW_CLOSE_TIMES = f"""{EVENTS},
windows AS (
    SELECT window_start, count(*) AS event_count, min(min(msg_timestamp)) OVER (
        ORDER BY window_start RANGE BETWEEN INTERVAL 2 MINUTE FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS closed_at
    FROM timed GROUP BY window_start
)
SELECT *, (epoch_us(closed_at) - epoch_us(window_start + INTERVAL 1 MINUTE)) / 1e6 AS wait_seconds
FROM windows"""

CLOCK_SKEW = f"""{EVENTS}
SELECT visitor, count(*) AS message_count,
    max(epoch_us(shopping_timestamp) - epoch_us(msg_timestamp)) / 1e6 AS greatest_lead_seconds,
    min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
FROM once WHERE shopping_timestamp > msg_timestamp + INTERVAL 1 MINUTE GROUP BY visitor"""

DUPLICATE_INFLATION = f"""{EVENTS}
SELECT date_trunc('hour', shopping_timestamp) AS hour_start, action_type, count(*) AS row_count,
    count(DISTINCT (topic, visitor, shopping_timestamp, target, value, url)) AS event_count,
    row_count / event_count - 1 AS inflation
FROM timed GROUP BY hour_start, action_type"""

COMMIT_LATENCY = f"""{MESSAGES},
offered AS (
    SELECT topic, msg_partition, msg_offset, msg_timestamp,
        unnest((SELECT list(DISTINCT group_name) FROM offset_commits)) AS group_name
    FROM messages WHERE topic IN {TOPIC_LIST}
), waits AS (
    SELECT m.*, (epoch_us(min(c.committed_at)) - epoch_us(m.msg_timestamp)) / 1e6 AS seconds
    FROM offered m LEFT JOIN offset_commits c
        ON c.group_name = m.group_name AND c.topic = m.topic AND c.msg_partition = m.msg_partition
        AND c.next_offset > m.msg_offset
    GROUP BY m.topic, m.msg_partition, m.msg_offset, m.msg_timestamp, m.group_name
)
SELECT group_name, topic, date_trunc('hour', msg_timestamp) AS hour_start,
    count(*) AS message_count, count(seconds) AS confirmed_count,
    round(median(seconds), 7) AS median_seconds, max(seconds) AS max_seconds
FROM waits GROUP BY ALL"""
