"""DuckDB SQL equivalents of the `metrics` plans."""

from cartwake.plans.common_sql import EVENTS, TOPIC_LIST

_METRIC_LINE = r"""
'events_total{topic="' || replace(replace(replace(topic, '\', '\\'), '"', '\"'), chr(10), '\n')
    || '"} ' || count(*) || '.0' AS line"""

TOPIC_COUNTERS = f"""
SELECT topic, count(*) AS total, {_METRIC_LINE}
FROM topic_messages WHERE topic IN {TOPIC_LIST} GROUP BY topic"""

EXPORTER_COUNTERS = f"""
WITH current_requests AS (
    SELECT DISTINCT *, substr(url_path, length('/process_event/') + 1) AS topic
    FROM exporter_requests QUALIFY started_at = max(started_at) OVER (PARTITION BY exporter)
)
SELECT exporter, topic, make_timestamp(epoch_us(max(started_at))) AS started_at,
    count(*) AS total, {_METRIC_LINE}
FROM current_requests
WHERE http_method IN ('GET', 'HEAD') AND starts_with(url_path, '/process_event/')
    AND topic <> '' AND NOT contains(topic, '/')
GROUP BY exporter, topic"""

SAMPLED_TOTALS = f"""
WITH arrivals AS (
    SELECT topic, epoch_us(msg_timestamp) // 15000000 + 1 AS tick, count(*) AS n
    FROM topic_messages WHERE topic IN {TOPIC_LIST} GROUP BY ALL
), ticks AS (
    SELECT topic, unnest(generate_series(min(tick), (SELECT max(tick) FROM arrivals))) AS tick
    FROM arrivals GROUP BY topic
)
SELECT topic, make_timestamp(tick * 15000000) AS sampled_at,
    (sum(n) OVER (PARTITION BY topic ORDER BY tick))::BIGINT AS total, coalesce(n, 0) AS added
FROM ticks LEFT JOIN arrivals USING (topic, tick)"""

_SCRAPES = """
WITH scrapes AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(scraped_at)) AS scraped_at),
        coalesce(http_status = 200, false) AS is_up
    FROM metric_scrapes
)"""

_SAMPLES = r"""
lines AS (
    SELECT *, unnest(whole_lines) AS line, generate_subscripts(whole_lines, 1)::INT AS line_no
    FROM (SELECT *, string_split(body, chr(10))[:-2] AS whole_lines FROM scrapes WHERE is_up)
), samples AS (
    SELECT scrape_id, line_no, exporter, scraped_at,
        regexp_extract(line, '^[^{ ]+') AS metric,
        if(contains(line, '{'), regexp_extract(line, '\{(.*)\}', 1), NULL) AS label_text,
        array_to_string(list_transform(
            string_split(list_filter(
                regexp_extract_all(label_text, '\w+="(\\.|[^"\\])*"'),
                lambda label: starts_with(label, 'topic=')
            )[1][8:-2], '\\'),
            lambda piece: replace(replace(piece, '\"', '"'), '\n', chr(10))
        ), '\') AS topic,
        try_cast(string_split(line, ' ')[-1] AS DOUBLE) AS sample_value
    FROM lines
    WHERE regexp_full_match(line, '[a-zA-Z_:][\w:]*(\{(\w+="(\\.|[^"\\])*",?)*\})? '
        || '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]Inf)')
)"""

SAMPLES = f"""{_SCRAPES}, {_SAMPLES}
FROM samples
UNION ALL SELECT scrape_id, 0, exporter, scraped_at, 'up', NULL, NULL, is_up::INT FROM scrapes"""

COUNTER_INCREASE = f"""{_SCRAPES}, {_SAMPLES},
series AS (
    SELECT *, lag(sample_value) OVER (
        PARTITION BY exporter, topic ORDER BY scraped_at, scrape_id, line_no
    ) AS previous
    FROM samples WHERE metric = 'events_total' AND topic IS NOT NULL AND isfinite(sample_value)
)
SELECT topic, date_trunc('minute', scraped_at) AS minute_start,
    sum(if(sample_value < previous, sample_value, sample_value - previous)) AS increase,
    count(*) FILTER (sample_value < previous) AS reset_count,
    count(DISTINCT exporter) AS exporter_count
FROM series WHERE previous IS NOT NULL GROUP BY ALL"""

OUTAGES = f"""{_SCRAPES},
numbered AS (
    SELECT *, row_number() OVER in_order - row_number() OVER alike AS run_no,
        lead(if(is_up, scraped_at, NULL)) OVER in_order AS next_success
    FROM scrapes
    WINDOW in_order AS (PARTITION BY exporter ORDER BY scraped_at, scrape_id),
        alike AS (PARTITION BY exporter, is_up ORDER BY scraped_at, scrape_id)
)
SELECT exporter, first(scrape_id ORDER BY scraped_at, scrape_id) AS first_scrape_id,
    min(scraped_at) AS down_at, count(*) AS failed_count, max(next_success) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(down_at)) / 1e6 AS down_seconds
FROM numbered WHERE NOT is_up GROUP BY exporter, run_no"""

MISSED_SCRAPES = f"""{_SCRAPES}
SELECT exporter, lag(scraped_at) OVER (PARTITION BY exporter ORDER BY scraped_at) AS paused_at,
    scraped_at AS resumed_at,
    round((epoch_us(scraped_at) - epoch_us(paused_at)) / 15e6)::BIGINT - 1 AS missed_count
FROM scrapes QUALIFY missed_count > 0"""

REQUEST_OUTCOMES = """
WITH routed AS (
    SELECT DISTINCT *, CASE
        WHEN url_path LIKE '/process!_event/_%' ESCAPE '!' AND url_path NOT LIKE '/%/%/%'
            THEN 'counted'
        WHEN url_path = '/metrics' OR url_path LIKE '/metrics/%' THEN 'scraped'
        WHEN url_path = '/' THEN 'greeted'
    END AS route
    FROM exporter_requests
)
SELECT exporter,
    CASE
        WHEN http_method IS NULL OR url_path IS NULL THEN 'unreadable'
        WHEN route IS NULL THEN 'unknown_route'
        WHEN http_method NOT IN ('GET', 'HEAD') THEN 'wrong_method'
        ELSE route
    END AS outcome,
    count(*) AS request_count, make_timestamp(epoch_us(min(received_at))) AS first_seen,
    make_timestamp(epoch_us(max(received_at))) AS last_seen,
    count(*) / sum(count(*)) OVER (PARTITION BY exporter) AS exporter_share
FROM routed GROUP BY exporter, outcome"""

SERIES_SUMMARIES = f"""{_SCRAPES}, {_SAMPLES},
placed AS (
    SELECT *, unnest(['5min', 'hour']) AS grain, unnest([5, 60]) AS minutes,
        if(isfinite(sample_value), sample_value, NULL) AS finite
    FROM samples
)
SELECT grain, time_bucket(to_minutes(minutes), scraped_at) AS period_start, exporter, metric,
    label_text, count(*) AS sample_count, count(finite) AS finite_count, min(finite) AS min_value,
    max(finite) AS max_value, avg(finite) AS mean_value,
    arg_max(finite, (scraped_at, scrape_id, line_no)) AS last_value
FROM placed GROUP BY ALL"""

ACTION_METRICS = f"""{EVENTS},
pushed AS (
    SELECT coalesce(action_type, '') AS action_label, window_end, sum(event_count) AS events
    FROM minutes WHERE window_end <= (FROM watermark) GROUP BY ALL
)
SELECT action_label, sum(events)::BIGINT AS total, max(window_end) AS last_window_end,
    arg_max(events, window_end)::BIGINT AS last_count
FROM pushed GROUP BY ALL"""
