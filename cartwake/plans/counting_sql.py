"""DuckDB SQL equivalents of the `counting` plans."""

from cartwake.model import ACTIONS
from cartwake.plans.common_sql import ACTION_LIST, EVENTS, TOPIC_LIST

ALL_WINDOWS = f"{EVENTS} SELECT * FROM minutes"

CLOSED_WINDOWS = f"{EVENTS} SELECT * FROM minutes WHERE window_end <= (FROM watermark)"

CLOSED_WINDOWS_PER_SINK = f"""{EVENTS}
SELECT unnest(['collection', 'metrics']) AS sink, * FROM minutes
WHERE window_end <= (FROM watermark)"""

WINDOWS_BY_RUN = f"""{EVENTS},
runs AS (SELECT *, msg_timestamp < TIMESTAMP '2025-11-02 18:24:30' AS in_first FROM timed),
stop AS (SELECT max(shopping_timestamp) - INTERVAL 1 MINUTE FROM runs WHERE in_first),
judged AS (SELECT *, if(window_end <= (FROM stop), 1, 2) AS run_no FROM runs)
SELECT window_start, window_end, action_type, count(*) AS event_count, run_no FROM judged
WHERE (in_first OR run_no = 2) AND window_end <= (FROM watermark) GROUP BY ALL"""

WINDOWS_SINCE_FIRST_START = f"""{EVENTS},
counted AS (FROM timed WHERE msg_timestamp >= TIMESTAMP '2025-11-02')
SELECT window_start, window_end, action_type, count(*) AS event_count FROM counted
WHERE window_end <= (SELECT max(shopping_timestamp) - INTERVAL 1 MINUTE FROM counted)
GROUP BY ALL"""

WINDOWS_WITHOUT_LATE_EVENTS = f"""{EVENTS},
waves AS (
    SELECT time_bucket(INTERVAL 12 HOUR, msg_timestamp) AS wave,
        max(max(shopping_timestamp)) OVER (
            ORDER BY wave ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
        ) - INTERVAL 1 MINUTE AS too_late
    FROM shop_events GROUP BY wave
)
SELECT window_start, window_end, action_type, count(*) AS event_count
FROM timed JOIN waves ON wave = time_bucket(INTERVAL 12 HOUR, msg_timestamp)
WHERE coalesce(window_end > too_late, true) AND window_end <= (FROM watermark) GROUP BY ALL"""

DRAINED_WINDOWS = f"""{EVENTS}
SELECT *, if(window_end <= (FROM watermark), 'watermark', 'drain') AS closed_by FROM minutes"""

SLIDING_RATES = f"""{EVENTS},
spread AS (
    SELECT window_start - to_minutes(unnest(range(5))) AS window_start, action_type FROM timed
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS event_count,
    count(*) FILTER (action_type = 'add_to_cart') AS add_count,
    count(*) FILTER (action_type = 'purchase') AS purchase_count,
    event_count / 300 AS events_per_second,
    purchase_count / nullif(add_count, 0) AS purchases_per_add
FROM spread WHERE window_end <= (FROM watermark) GROUP BY window_start"""

ROLLUP = f"""{EVENTS},
series AS (
    SELECT window_start, false AS all_actions, action_type, event_count AS n FROM minutes
    UNION ALL SELECT window_start, true, NULL, count(*) FROM timed GROUP BY ALL
)
SELECT grain, date_trunc(grain, window_start) AS period_start, all_actions, action_type,
    sum(n)::BIGINT AS event_count, count(*) AS active_minutes, max(n) AS peak_count,
    first(window_start ORDER BY n DESC, window_start) AS peak_minute
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM series) GROUP BY ALL"""

SPIKES = f"""{EVENTS},
judged AS (
    SELECT *, coalesce(sum(event_count) OVER last_hour, 0) AS total,
        60 * coalesce(sum(event_count * event_count) OVER last_hour, 0) - total * total AS spread,
        60 * event_count - total AS excess
    FROM minutes WHERE action_type IN {ACTION_LIST}
    WINDOW last_hour AS (
        PARTITION BY action_type ORDER BY window_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
)
SELECT window_start, action_type, event_count, total / 60 AS baseline_mean,
    sqrt(spread) / 60 AS baseline_sd
FROM judged WHERE event_count >= 5 AND excess > 0 AND excess * excess > 16 * spread"""

_ACTION_COLUMNS = ", ".join(
    f"count(shopping_timestamp) FILTER (action_type = '{action}') AS {action}_count"
    for action in ACTIONS
)

TOPIC_ACTION_MATRIX = f"""{EVENTS}
SELECT topic, {_ACTION_COLUMNS},
    count(shopping_timestamp) FILTER (action_type NOT IN {ACTION_LIST}) AS other_count,
    count(shopping_timestamp) FILTER (action_type IS NULL) AS no_action_count,
    count(msg_offset) - count(shopping_timestamp) AS no_time_count, count(msg_offset) AS total
FROM (SELECT unnest({TOPIC_LIST}) AS topic) LEFT JOIN shop_events USING (topic) GROUP BY topic"""
