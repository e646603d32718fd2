"""DuckDB SQL reference queries for the `repair` plans."""

from cartwake.plans.common_sql import EVENTS

_STORED_COUNTS = """
stored AS (
    SELECT make_timestamp(epoch_us(time_window.start_time)) AS window_start,
        make_timestamp(epoch_us(last(time_window.end_time ORDER BY doc_id))) AS window_end,
        action_type, last(event_count ORDER BY doc_id) AS latest_count, max(doc_id) AS latest_id,
        count(*) AS copies, count(DISTINCT event_count) > 1 AS counts_differ,
        sum(event_count)::BIGINT AS summed_count
    FROM count_documents WHERE time_window.start_time IS NOT NULL
    GROUP BY time_window.start_time, action_type
)"""

_ALIGNED_COUNTS = f"""{EVENTS}, {_STORED_COUNTS},
log_start AS (SELECT min(msg_timestamp) FROM texts),
both_sides AS (
    SELECT coalesce(r.window_start, s.window_start) AS window_start,
        coalesce(r.action_type, s.action_type) AS action_type,
        r.event_count AS recount, s.latest_count, s.summed_count, s.copies
    FROM (FROM minutes WHERE window_start >= (FROM log_start)) AS r FULL JOIN stored AS s
        ON r.window_start = s.window_start AND r.action_type IS NOT DISTINCT FROM s.action_type
)"""

COMPACTED_DOCUMENTS = f"""WITH {_STORED_COUNTS}
SELECT window_start, window_end, action_type, latest_count AS event_count, latest_id AS doc_id,
    copies, counts_differ, summed_count - latest_count AS excess_count
FROM stored"""

RECONCILED_COUNTS = f"""{_ALIGNED_COUNTS}
SELECT window_start, action_type, coalesce(recount, 0) AS log_count,
    coalesce(summed_count, 0) AS stored_count, coalesce(copies, 0) AS document_count,
    CASE
        WHEN copies IS NULL THEN 'missing'
        WHEN recount IS NULL THEN 'extra'
        WHEN copies > 1 THEN 'duplicated'
        WHEN recount <> summed_count THEN 'differs'
        ELSE 'equal'
    END AS verdict
FROM both_sides
WHERE window_start BETWEEN (FROM log_start) AND (SELECT max(window_start) FROM stored)"""

MERGED_COUNTS = f"""{_ALIGNED_COUNTS}
SELECT window_start, action_type, coalesce(recount, latest_count) AS event_count,
    latest_count AS previous_count,
    CASE
        WHEN latest_count IS NULL THEN 'inserted'
        WHEN recount IS NULL THEN 'kept'
        WHEN recount <> latest_count THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM both_sides"""

ROWS_BY_DELIVERY = """
WITH stored AS (
    SELECT * REPLACE (make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp) FROM topic_messages
), placed AS (
    SELECT *, if(msg_timestamp::DATE < max(msg_timestamp::DATE) OVER (), 'day', 'hour') AS grain
    FROM stored
)
SELECT grain, date_trunc(grain, msg_timestamp) AS period_start, topic, msg_partition, msg_offset,
    msg_timestamp, lower(hex(msg_key)) AS key_hex, sha256(msg_value) AS value_sha256
FROM placed"""
