"""Tests for payload decoding and encoding. All malformed payloads are synthetic."""

import itertools
import json
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from cartwake.model import EVENT_FIELDS, EVENT_TIME
from cartwake.operators.codec import decode, encode_actions, normalize
from cartwake.plans.consuming import decode_events
from tests import awkward, plain
from tests.rows import (
    NOON,
    make_action,
    make_timestamp,
    to_multiset,
    make_message,
    make_payload,
    read_rows,
    collect_records,
    make_table_df,
)

TIMESTAMP_CASES = {
    '"2025-06-01T12:00:00Z"': NOON,
    '"2025-06-01T12:00:00.000001Z"': make_timestamp(micros=1),
    '"2025-06-01T12:00:00.1234569Z"': make_timestamp(micros=123456),
    '"2025-06-01T14:00:00.5+02:00"': make_timestamp(seconds=0.5),
    '"2025-06-01T07:00:00-0500"': NOON,
    '"2025-06-01T12:00:00"': NOON,
    '"2025-06-01T12:00Z"': NOON,
    '"2025-03-09T02:30:00"': datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    '"20250601T120000Z"': NOON,
    '"20250601T1400+02"': NOON,
    '"2025-06-01T12:00:00,5"': make_timestamp(seconds=0.5),
    '"2025-06-01T12:0000Z"': None,
    "1748779200": NOON,
    '1748779200, "meta": {"shopping_timestamp": 5}': NOON,
    '1748779200, "shopping_timestamp": "1748779200"': None,
    '"1748779200", "shopping_timestamp": 1748779200': NOON,
    '"1748779200"': None,
    "1748779200.5": None,
    "99999999999999999999": None,
    '"2025-02-30T12:00:00Z"': None,
    '"2025"': None,
    '"12:00:00"': None,
    '"now"': None,
    '""': None,
    "true": None,
    "null": None,
}

STRING_CASES = {
    '" padded "': " padded ",
    r'"a\"b\\c\né😀"': 'a"b\\c\né😀',
    '"}{"': "}{",
    '""': "",
    "3": "3",
    "12345678.5": "12345678.5",
    "0.0001": "0.0001",
    "0.12345678901234567890123": "0.12345678901234567890123",
    "1e400": "1e400",
    '{"b": [-0.0001 , "7, 8]"], "a": 12345678.5}': '{"b":[-0.0001,"7, 8]"],"a":12345678.5}',
    r'"\"url\": \"x"': '"url": "x',
    "false": "false",
    '{"z": 1, "a": [null, "x"]}': '{"z":1,"a":[null,"x"]}',
    "null": None,
}

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"plain text",
    make_payload(NOON)[:-1],
    make_payload(NOON) + b" trailing",
    make_payload(NOON) + b"}",
    make_payload(NOON) + b",0]}",
    make_payload(NOON) + make_payload(NOON),
    make_payload(NOON) + b"," + make_payload(NOON),
    b"[" + make_payload(NOON) + b"]",
    json.dumps(make_payload(NOON).decode()).encode(),
    make_payload(NOON).replace(b'"', b"'"),
    make_payload(NOON).replace(b"click", b"raw\nbreak"),
    b'{"action_type": "click", "value": NaN}',
    b'{"action_type": "click", "value": 01}',
    b'{"action_type": "click", 1: 2}',
]


def make_messages_df(spark, payloads):
    rows = [
        make_message(payload, offset=offset) for offset, payload in enumerate(payloads)
    ]
    return make_table_df(spark, "topic_messages", rows)


def decode_payloads(spark, payloads, fields=EVENT_FIELDS) -> list[dict]:
    return collect_records(
        decode(make_messages_df(spark, payloads), fields)
        .orderBy("msg_offset")
        .select(*fields)
    )


def test_parses_timestamps_and_preserves_other_fields_when_timestamp_is_invalid(spark):
    payloads = [
        make_payload(None).replace(b"null", raw_timestamp.encode())
        for raw_timestamp in TIMESTAMP_CASES
    ]
    events = decode_payloads(spark, payloads)
    assert (
        dict(zip(TIMESTAMP_CASES, (event[EVENT_TIME] for event in events)))
        == TIMESTAMP_CASES
    )
    assert {event["action_type"] for event in events} == {"click"}


def test_strings_are_unescaped_and_other_values_become_compact_json(spark):
    payloads = [
        make_payload(NOON).replace(b'"v"', raw_value.encode())
        for raw_value in STRING_CASES
    ]
    assert [event["value"] for event in decode_payloads(spark, payloads)] == list(
        STRING_CASES.values()
    )


def test_malformed_payloads_decode_to_null_fields(spark):
    assert decode_payloads(spark, MALFORMED_PAYLOADS) == [
        dict.fromkeys(EVENT_FIELDS)
    ] * len(MALFORMED_PAYLOADS)


def test_matches_top_level_keys_case_sensitively_and_keeps_last_duplicate(spark):
    payload = b'{"url": "a", "Target": "b", "more": {"value": "c"}, "url": "d", "action_type": "\xff"}'
    (event,) = decode_payloads(spark, [payload])
    assert event == {**dict.fromkeys(EVENT_FIELDS), "url": "d", "action_type": "�"}


def test_decoding_matches_reference_parser_on_fuzzed_payloads(spark):
    rng = random.Random(1)
    fragments = [
        b"",
        b'"',
        b"\\",
        b"}",
        b"{",
        b",",
        b":",
        b" ",
        b"\t",
        b"\xff",
        b"\\n",
        "é".encode(),
    ]

    def make_fuzzed_payload() -> bytes:
        payload = make_payload(
            make_timestamp(micros=rng.randrange(2)), value=rng.choice(["v", "é", 'a"b'])
        )
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(payload) + 1)
            payload = (
                payload[:index]
                + rng.choice(fragments)
                + payload[index + rng.randrange(2) :]
            )
        return payload

    payloads = [make_fuzzed_payload() for _ in range(5000)]
    for payload, event in zip(payloads, decode_payloads(spark, payloads), strict=True):
        assert event == plain.decode(payload), payload


def test_decoding_matches_reference_parser_on_stored_messages(spark, stored_tables):
    data_dir = stored_tables / "sf0.01"
    result_df = decode_events(spark, str(data_dir))
    expected_events = plain.events(read_rows(data_dir, "topic_messages"))
    columns = result_df.columns
    assert to_multiset(result_df) == to_multiset(
        [tuple(event[name] for name in columns) for event in expected_events]
    )


@pytest.mark.parametrize("fields", list(itertools.combinations(EVENT_FIELDS, 2)))
def test_decoded_values_are_independent_of_field_selection(spark, fields):
    payloads = [
        make_payload(NOON, *values)
        for values in itertools.product(["x", '"', "\\"], repeat=4)
    ]
    # A malformed value must invalidate the whole payload even if its field is not selected.
    payloads += [
        make_payload(NOON).replace(b'"v"', malformed)
        for malformed in (b'"\\x"', b'"\t"', b"[1,]")
    ]
    expected = [
        {name: plain.decode(payload)[name] for name in fields} for payload in payloads
    ]
    assert decode_payloads(spark, payloads, fields) == expected


@pytest.mark.parametrize("bad", [None, b"plain text", b'{"value": "\xff"}'])
def test_strict_decoding_error_includes_topic_partition_and_offset(spark, bad):
    with pytest.raises(PySparkException, match="page_loaded/0 at offset 1"):
        decode(make_messages_df(spark, [make_payload(NOON), bad]), strict=True).count()


def test_strict_decoding_accepts_missing_fields_and_invalid_timestamps(spark):
    messages_df = make_messages_df(spark, [b"{}", b'{"shopping_timestamp": "soon"}'])
    assert decode(messages_df, strict=True).count() == 2


def get_published_payload(spark, send_time=None, **columns) -> dict:
    actions_df = make_table_df(spark, "shopper_actions", [make_action(1, 1, **columns)])
    (message,) = collect_records(encode_actions(actions_df, send_time))
    assert message["msg_key"] is None
    return json.loads(message["msg_value"])


def test_published_payload_has_all_keys_in_order_and_preserves_text(spark):
    payload = get_published_payload(
        spark,
        acted_at=make_timestamp(micros=120000),
        value='a"\\\n\x01é',
        page_title="unused",
    )
    expected_values = ["2025-06-01T12:00:00.120000Z", None, None, 'a"\\\n\x01é', None]
    assert list(payload.items()) == list(zip(EVENT_FIELDS, expected_values))


def test_landing_page_without_timestamp_uses_page_title_and_send_time(spark):
    payload = get_published_payload(spark, NOON, page_title="Sale")
    assert payload[EVENT_TIME] == "2025-06-01T12:00:00Z"
    assert payload["value"] == "Home Page engagement - Sale"


def test_send_time_defaults_to_current_time(spark):
    send_time = datetime.fromisoformat(get_published_payload(spark)[EVENT_TIME])
    assert abs(datetime.now(UTC) - send_time) < timedelta(minutes=5)


def test_normalize_preserves_fields_and_is_idempotent(spark):
    messages_df = make_table_df(
        spark, "topic_messages", awkward.generate_tables()["topic_messages"]
    )
    original_events = [
        event
        for event in plain.events(collect_records(messages_df))
        if event[EVENT_TIME]
    ]
    normalized_df = normalize(messages_df)

    def extract_fields(events):
        return to_multiset(
            [tuple(event[name] for name in EVENT_FIELDS) for event in events]
        )

    assert extract_fields(
        plain.events(collect_records(normalized_df))
    ) == extract_fields(original_events)
    assert to_multiset(normalize(normalized_df)) == to_multiset(normalized_df)
