"""String expressions for an event's visitor ID, page, product, search term and log entry."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path prefix that precedes the product name in a product page URL.
PRODUCT_PATH = "/item/"

# (padded label, column name) for each line of a log entry.
LOG_LABELS = (
    ("Shopping_Timestamp    : ", "time_text"),
    ("Action_Type  : ", "action_type"),
    ("Target       : ", "target"),
    ("Value        : ", "value"),
    ("URL          : ", "url"),
)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def decode_visitor_id(key_col: str = "msg_key") -> Column:
    """Decode the message key as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.col(key_col).cast("string"))


def extract_page(url: Column | str = "url") -> Column:
    """Return the URL without its query string and fragment, or null if the result is empty."""
    return F.nullif(_strip_query_and_fragment(url), F.lit(""))


def extract_product(url: Column | str = "url") -> Column:
    """Return the path segment after the first /item/, or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract(_strip_query_and_fragment(url), f"{PRODUCT_PATH}([^/]*)", 1),
        F.lit(""),
    )


def extract_campaign(url: Column | str = "url") -> Column:
    """Return the URL's `src` tracking parameter (traffic source), or an empty string if missing."""
    return F.coalesce(F.regexp_extract(url, "[?&]src=([^&#]*)", 1), F.lit(""))


def _strip_query_and_fragment(url: Column | str) -> Column:
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def normalize_search_term(value: Column | str = "value") -> Column:
    """Strip the publisher's ' search' suffix, normalize whitespace and lowercase the term."""
    search_term = F.regexp_replace(value, r" search\z", "")
    return F.lower(F.trim(F.regexp_replace(search_term, r"\s+", " ")))


def format_log_entry() -> Column:
    """Format the row's event as a human-readable log entry, showing missing fields as None."""
    header = F.concat(F.lit("\n--- Event from topic: "), F.col("topic"), F.lit(" ---"))
    lines = (
        F.concat(F.lit(label), F.coalesce(col_name, F.lit("None")))
        for label, col_name in LOG_LABELS
    )
    return F.concat_ws("\n", header, *lines)
