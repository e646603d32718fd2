"""Event stream constants and table schemas."""

# The topics that publishers send to and consumers subscribe to.
TOPICS = (
    "page_loaded",
    "product_searched",
    "product_clicked",
    "warranty_selected",
    "added_to_cart",
    "product_availability",
    "product_variant_selected",
    "cart_viewed",
    "checking_out",
)

# The declared values of action_type. Topic and action cannot be derived from each other.
ACTIONS = ("click", "search", "add_to_cart", "purchase", "product_unavailable")

# Payload keys, in serialisation order.
EVENT_TIME = "shopping_timestamp"
TEXT_FIELDS = ("action_type", "target", "value", "url")
EVENT_FIELDS = (EVENT_TIME, *TEXT_FIELDS)

# The column used for windows and watermarks: the event time, shifted by `to_window_time`.
WINDOW_TIME = "window_time"

# A position uniquely identifies a message; rows with the same position are duplicates.
PARTITION_COLUMNS = ("topic", "msg_partition")
POSITION_COLUMNS = (*PARTITION_COLUMNS, "msg_offset")

MESSAGE_SCHEMA = (
    "msg_offset bigint, topic string, msg_partition bigint, msg_key binary, msg_value binary, "
    "msg_timestamp timestamp, timestamp_type int"
)

DOCUMENT_SCHEMA = (
    "doc_id string, time_window struct<start_time: timestamp, end_time: timestamp>, "
    "action_type string, event_count bigint"
)

COUNT_SCHEMA = "window_start timestamp, window_end timestamp, action_type string, event_count bigint"

TABLE_SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "count_documents": DOCUMENT_SCHEMA,
    "shopper_actions": (
        "action_id bigint, session_id bigint, visitor_id bigint, step_no int, acted_at timestamp, "
        "topic string, action_type string, target string, value string, url string, "
        "page_title string"
    ),
    "send_receipts": (
        "send_id bigint, publisher string, topic string, sent_at timestamp, elapsed_ms int, "
        "retries int, error_text string, msg_partition bigint, msg_offset bigint"
    ),
    "offset_commits": (
        "commit_id bigint, group_name string, topic string, msg_partition bigint, "
        "next_offset bigint, committed_at timestamp"
    ),
    "exporter_requests": (
        "request_id bigint, exporter string, started_at timestamp, received_at timestamp, "
        "http_method string, url_path string"
    ),
    "metric_scrapes": (
        "scrape_id bigint, exporter string, scraped_at timestamp, http_status int, body string"
    ),
}
