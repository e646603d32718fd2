"""DuckDB SQL reference queries for the `products` plans."""

from cartwake.plans.common_sql import ACTION_LIST, EVENTS, STEPS

_AVAILABILITY_STATES = f"""
states AS (
    SELECT product, shopping_timestamp AS time,
        bool_or(action_type = 'product_unavailable') AS unavailable
    FROM timed
    WHERE topic = 'product_availability' AND product IS NOT NULL AND action_type IN {ACTION_LIST}
    GROUP BY ALL
)"""

_CART_CONTENTS = """
contents AS MATERIALIZED (
    SELECT DISTINCT session_id, product FROM steps
    WHERE topic = 'added_to_cart' AND product IS NOT NULL
)"""

LATEST_AVAILABILITY = f"""{EVENTS}, {_AVAILABILITY_STATES}
SELECT product, NOT arg_max(unavailable, time) AS available, max(time) AS as_of,
    max(time) FILTER (unavailable) AS last_unavailable_at
FROM states GROUP BY product"""

TRENDING_PRODUCTS = f"""{EVENTS},
adds AS (
    SELECT date_trunc('hour', shopping_timestamp) AS hour_start, product, count(*) AS add_count
    FROM timed WHERE topic = 'added_to_cart' AND product IS NOT NULL GROUP BY ALL
)
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY add_count DESC, product))::INT
        AS product_rank,
    product, add_count
FROM adds WHERE hour_start + INTERVAL 1 HOUR <= (FROM watermark) QUALIFY product_rank <= 10"""

UNAVAILABLE_PERIODS = f"""{EVENTS}, {_AVAILABILITY_STATES},
ended AS (
    SELECT *, min(time) FILTER (NOT unavailable) OVER (PARTITION BY product ORDER BY time DESC)
        AS available_again
    FROM states
)
SELECT product, min(time) AS unavailable_from, max(time) AS last_confirmed,
    count(*) AS report_times, available_again
FROM ended WHERE unavailable GROUP BY ALL"""

PRODUCT_ENGAGEMENT = f"""{EVENTS}
SELECT product, count(*) FILTER (topic = 'product_clicked') AS click_count,
    count(*) FILTER (topic = 'product_variant_selected') AS variant_count,
    count(*) FILTER (topic = 'warranty_selected') AS warranty_count,
    count(*) FILTER (topic = 'added_to_cart') AS add_count,
    count(DISTINCT visitor) AS visitor_count, add_count / nullif(click_count, 0) AS adds_per_click,
    warranty_count / nullif(add_count, 0) AS warranties_per_add
FROM once WHERE product IS NOT NULL GROUP BY product"""

PRODUCT_GROUPS = f"""{STEPS}, {_CART_CONTENTS},
links AS MATERIALIZED (
    SELECT a.product, b.product AS partner
    FROM contents AS a JOIN contents AS b USING (session_id) GROUP BY ALL HAVING count(*) >= 2
), reach AS (
    SELECT product AS origin, product FROM contents
    UNION SELECT origin, partner FROM reach JOIN links USING (product)
), grouped AS (
    SELECT origin AS product, min(reach.product) AS group_id, count(*) AS group_size
    FROM reach GROUP BY origin
)
SELECT product, group_id, group_size, count(*) AS cart_count
FROM grouped JOIN contents USING (product) GROUP BY ALL"""

FREQUENT_ITEMSETS = f"""{STEPS}, {_CART_CONTENTS},
total AS (SELECT count(DISTINCT session_id) FROM contents),
shares AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY product) / (FROM total) AS share FROM contents
    QUALIFY count(*) OVER (PARTITION BY product) >= 3
), subsets AS (
    SELECT session_id, product AS products, product AS last, 1 AS set_size, share AS chance
    FROM shares
    UNION ALL
    SELECT session_id, products || '/' || product, product, set_size + 1, chance * share
    FROM subsets JOIN shares USING (session_id) WHERE product > last AND set_size < 4
)
SELECT products, set_size, count(*) AS cart_count, count(*) / (FROM total) AS support,
    count(*) / (FROM total) / max(chance) AS lift
FROM subsets WHERE set_size > 1 GROUP BY products, set_size
HAVING count(*) >= 3 AND count(*) * 1000 >= (FROM total)"""
