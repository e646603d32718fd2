"""DuckDB SQL equivalents of the `journeys` plans that can be expressed in SQL."""

from cartwake.operators.sessions import FUNNEL_STAGES, SHOPPING_SCRIPT
from cartwake.plans.common_sql import STEPS

SCRIPT_PROGRESS = f"""{STEPS},
sessions AS (
    SELECT session_id, count(*) AS action_count, list(topic ORDER BY position) AS topics,
        {list(SHOPPING_SCRIPT)} AS script
    FROM steps GROUP BY session_id
)
SELECT session_id, action_count,
    len(list_filter(range(1, len(script) + 1), lambda n: topics[:n] = script[:n]))::INT
        AS steps_matched,
    script[steps_matched + 1] AS expected_topic, topics[steps_matched + 1] AS found_topic,
    CASE
        WHEN found_topic IS NOT NULL THEN 'deviated'
        WHEN expected_topic IS NOT NULL THEN 'stopped'
        ELSE 'complete'
    END AS outcome
FROM sessions"""

ATTRIBUTED_ADDS = f"""{STEPS}
SELECT a.action_id, a.session_id, a.product, s.action_id AS search_action_id,
    s.value AS search_text,
    (epoch_us(a.acted_at) - epoch_us(s.acted_at)) / 1e6 AS seconds_since_search,
    EXISTS (
        FROM steps AS c
        WHERE c.session_id = a.session_id AND c.position > a.position AND c.topic = 'checking_out'
    ) AS checked_out
FROM (FROM steps WHERE topic = 'added_to_cart') AS a
    ASOF LEFT JOIN (FROM steps WHERE topic = 'product_searched') AS s
    ON a.session_id = s.session_id AND a.position > s.position"""

FUNNEL = f"""{STEPS},
sessions AS (
    SELECT min(acted_at)::DATE AS session_date, string_agg(
        coalesce(list_position({list(FUNNEL_STAGES)}, topic), 0)::VARCHAR, '' ORDER BY position
    ) AS trail, unnest(range(1, 7))::INT AS stage_no
    FROM steps GROUP BY session_id
)
SELECT session_date, stage_no, {list(FUNNEL_STAGES)}[stage_no] AS topic,
    count(*) FILTER (trail LIKE left('%1%2%3%4%5%6%', 2 * stage_no + 1)) AS session_count,
    session_count / nullif(count(*) FILTER (trail LIKE left('%1%2%3%4%5%', 2 * stage_no - 1)), 0)
        AS conversion
FROM sessions GROUP BY session_date, stage_no"""

TRANSITIONS = f"""{STEPS},
moves AS (
    SELECT topic AS from_topic, lead(topic) OVER in_order AS to_topic,
        epoch_us(lead(acted_at) OVER in_order) - epoch_us(acted_at) AS micros
    FROM steps WINDOW in_order AS (PARTITION BY session_id ORDER BY position)
)
SELECT from_topic, to_topic, count(*) AS move_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_topic) AS move_share,
    median(micros) FILTER (micros >= 0) / 1e6 AS median_seconds
FROM moves GROUP BY from_topic, to_topic"""

CHECKOUT_PROBABILITY = f"""{STEPS},
paths AS (
    SELECT *, min(position) FILTER (topic = 'checking_out') OVER (PARTITION BY session_id)
        AS checkout
    FROM steps QUALIFY page IS NOT NULL AND coalesce(position < checkout, true)
), moves AS (
    SELECT page, lead(page, 1, if(checkout IS NULL, '#exit', '#checkout')) OVER (
        PARTITION BY session_id ORDER BY position
    ) AS successor
    FROM paths QUALIFY successor <> page
), shares AS MATERIALIZED (
    SELECT page, successor, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
    FROM moves GROUP BY page, successor
), arrivals AS (
    SELECT '#checkout' AS page, 0 AS move_no, 1::DOUBLE AS chance
    UNION ALL
    SELECT s.page, move_no + 1, sum(share * chance)
    FROM arrivals AS a JOIN shares AS s ON s.successor = a.page WHERE move_no < 10 GROUP BY ALL
)
SELECT page, move_count, coalesce(sum(chance), 0) AS checkout_probability
FROM (SELECT page, count(*) AS move_count FROM moves GROUP BY page)
    LEFT JOIN arrivals USING (page)
GROUP BY ALL"""
