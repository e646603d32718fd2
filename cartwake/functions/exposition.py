"""Format topic counters and parse sample lines in the Prometheus text exposition format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTER_NAME = "events_total"
EXPOSITION_HEADER = (
    f"# HELP {COUNTER_NAME} Shop events counted per topic",
    f"# TYPE {COUNTER_NAME} counter",
)

# (character, escape sequence) pairs for label values. The backslash must be escaped first.
_ESCAPES = (("\\", r"\\"), ('"', r"\""), ("\n", r"\n"))

_QUOTED_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_LABEL_PATTERN = rf"[a-zA-Z_]\w*+={_QUOTED_PATTERN}"
_NUMBER_PATTERN = r"(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|[+-]Inf)"
_SAMPLE_PATTERN = rf"(?s)^[a-zA-Z_:][\w:]*+(?:\{{(?:{_LABEL_PATTERN}(?:,{_LABEL_PATTERN})*+,?)?\}})? {_NUMBER_PATTERN}\z"


def format_sample_line(
    metric_name: str, label_name: str, label_value: Column, value: Column
) -> Column:
    """Format a sample line with a single label and an integer `value`."""
    for char, escaped in _ESCAPES:
        label_value = F.replace(label_value, F.lit(char), F.lit(escaped))
    prefix = F.lit(f'{metric_name}{{{label_name}="')
    return F.concat(
        prefix, label_value, F.lit('"} '), value.cast("string"), F.lit(".0")
    )


def format_counter_line(topic: Column, total: Column) -> Column:
    return format_sample_line(COUNTER_NAME, "topic", topic, total)


def parse_integer_value(line: Column) -> Column:
    """Parse the value written by `format_sample_line` as a bigint; a double could lose precision."""
    return F.regexp_extract(line, r" (-?\d+)\.0\z", 1).cast("bigint")


def is_valid_sample(line: Column) -> Column:
    """Check whether a line is a well-formed sample. The parsers below assume that it is."""
    return line.rlike(_SAMPLE_PATTERN)


def parse_metric_name(line: Column) -> Column:
    return F.substring_index(F.substring_index(line, "{", 1), " ", 1)


def extract_raw_labels(line: Column) -> Column:
    """Return the raw text between the outer braces, or null if there are no braces."""
    return F.when(line.contains("{"), F.regexp_extract(line, r"(?s)\{(.*)\}", 1))


def parse_sample_value(line: Column) -> Column:
    return F.substring_index(line, " ", -1).try_cast("double")


def parse_label_value(line: Column, label_name: str) -> Column:
    """Return the unescaped value of `label_name`, or null if the sample has no such label."""
    pattern = rf"(?s)^[^{{]*+\{{(?:(?!{label_name}=){_LABEL_PATTERN},)*+{label_name}=({_QUOTED_PATTERN})"
    quoted = F.regexp_extract(line, pattern, 1)
    with_newlines = F.regexp_replace(quoted, r"\G((?:[^\\]++|\\[^n])*+)\\n", "$1\n")
    return (
        F.when(~line.contains(f'{label_name}="'), None)
        .when(~line.contains("\\"), F.get(F.split(quoted, '"'), 1))
        .when(quoted != "", F.regexp_replace(with_newlines, r'\\([\\"])|"', "$1"))
    )
