"""Pure-Python reference logic for payloads, pages and sessions, used to verify Spark results."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta

from cartwake.model import EVENT_FIELDS, EVENT_TIME, TEXT_FIELDS, TOPICS

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?"
)


def parse_object(payload: bytes | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            (payload or b"").decode(errors="replace"), parse_constant=reject_constant
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def decode(payload: bytes | None) -> dict:
    parsed = parse_object(payload)
    if parsed is None:
        return dict.fromkeys(EVENT_FIELDS)
    text_fields = {name: _text(parsed.get(name)) for name in TEXT_FIELDS}
    return {EVENT_TIME: _parse_timestamp(parsed.get(EVENT_TIME)), **text_fields}


def _text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _parse_timestamp(value) -> datetime | None:
    try:
        if type(value) is int:
            return _EPOCH + timedelta(seconds=value)
        if isinstance(value, str) and re.fullmatch(_ISO_TIMESTAMP_PATTERN, value):
            timestamp = datetime.fromisoformat(value)
            return (
                timestamp.astimezone(UTC)
                if timestamp.tzinfo
                else timestamp.replace(tzinfo=UTC)
            )
    except (ValueError, OverflowError):
        pass
    return None


def events(messages: list[dict]) -> list[dict]:
    return [
        {**row, **decode(row["msg_value"])}
        for row in messages
        if row["topic"] in TOPICS
    ]


def page(url: str | None) -> str | None:
    return re.split("[?#]", url or "")[0] or None


def product(url: str | None) -> str | None:
    return (page(url) or "").partition("/item/")[2].partition("/")[0] or None


def sessions(actions: list[dict]) -> dict[int, list[dict]]:
    """Deduplicate actions by ID and group them by session in step order."""
    unique_actions = {row["action_id"]: row for row in actions}.values()
    by_session = defaultdict(list)
    for row in sorted(
        unique_actions, key=lambda row: (row["step_no"], row["action_id"])
    ):
        by_session[row["session_id"]].append(row)
    return by_session
