"""DuckDB SQL reference queries for the `visitors` plans that produce exact results."""

from cartwake.plans.common_sql import EVENTS

_KNOWN_VISITOR_EVENTS = (
    "known AS (FROM once WHERE visitor IS NOT NULL AND shopping_timestamp IS NOT NULL)"
)

VISITS = f"""{EVENTS},
gaps AS (
    SELECT *, shopping_timestamp - lag(shopping_timestamp) OVER (
        PARTITION BY visitor ORDER BY shopping_timestamp
    ) AS gap
    FROM timed WHERE visitor IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (
        PARTITION BY visitor ORDER BY shopping_timestamp
    ) AS visit_no
    FROM gaps
)
SELECT visitor, min(shopping_timestamp) AS first_event, max(shopping_timestamp) AS last_event,
    count(*) AS event_count, count(*) FILTER (topic = 'added_to_cart') AS add_count,
    bool_or(topic = 'checking_out') AS checked_out
FROM numbered GROUP BY visitor, visit_no
HAVING last_event + INTERVAL 30 MINUTE <= (FROM watermark)"""

ABANDONED_CARTS = f"""{EVENTS}, {_KNOWN_VISITOR_EVENTS}
SELECT msg_partition, msg_offset, visitor, product, shopping_timestamp AS added_at,
    shopping_timestamp + INTERVAL 30 MINUTE AS due_at
FROM known AS a
WHERE topic = 'added_to_cart' AND due_at < (FROM watermark) AND NOT EXISTS (
    FROM known AS c
    WHERE c.topic = 'checking_out' AND c.visitor = a.visitor AND c.shopping_timestamp
        BETWEEN a.shopping_timestamp AND a.shopping_timestamp + INTERVAL 30 MINUTE
)"""

SEARCH_CLICK_THROUGH = f"""{EVENTS}, {_KNOWN_VISITOR_EVENTS}
SELECT s.msg_partition, s.msg_offset, s.visitor, s.shopping_timestamp AS searched_at,
    s.value AS search_text, count(c.visitor) AS click_count,
    min(c.shopping_timestamp) AS first_click_at
FROM known AS s LEFT JOIN (FROM known WHERE topic = 'product_clicked') AS c
    ON c.visitor = s.visitor AND c.shopping_timestamp > s.shopping_timestamp
    AND c.shopping_timestamp <= s.shopping_timestamp + INTERVAL 5 MINUTE
WHERE s.topic = 'product_searched' AND searched_at + INTERVAL 5 MINUTE < (FROM watermark)
GROUP BY ALL"""

HIGH_RATE_VISITORS = f"""{EVENTS}, {_KNOWN_VISITOR_EVENTS},
bursts AS (
    SELECT visitor, shopping_timestamp, count(*) OVER (
        PARTITION BY visitor ORDER BY epoch_us(shopping_timestamp)
        RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    ) AS n
    FROM known
)
SELECT visitor, max(n) AS peak_count,
    first(shopping_timestamp ORDER BY n DESC, shopping_timestamp) AS peak_start,
    count(*) AS event_count, count(*) / (SELECT count(*) FROM known) AS traffic_share
FROM bursts GROUP BY visitor HAVING peak_count >= 20"""

TARGET_USAGE = f"""{EVENTS}
SELECT shopping_timestamp::DATE AS event_date, action_type, target, count(*) AS event_count,
    count(DISTINCT page) AS page_count, count(DISTINCT visitor) AS visitor_count,
    count(*) / sum(count(*)) OVER (PARTITION BY event_date, action_type) AS action_share
FROM once WHERE shopping_timestamp IS NOT NULL GROUP BY event_date, action_type, target"""

TOP_SEARCH_TERMS = rf"""{EVENTS},
terms AS (
    SELECT shopping_timestamp::DATE AS event_date,
        lower(trim(regexp_replace(
            regexp_replace(value, ' search$', ''), '[ \t\n\v\f\r]+', ' ', 'g'
        ), ' ')) AS term,
        count(*) AS search_count, count(DISTINCT visitor) AS visitor_count
    FROM once WHERE topic = 'product_searched' AND event_date IS NOT NULL AND term <> ''
    GROUP BY ALL
)
SELECT event_date,
    (row_number() OVER (PARTITION BY event_date ORDER BY search_count DESC, term))::INT
        AS term_rank,
    term, search_count, visitor_count
FROM terms QUALIFY term_rank <= 20"""
