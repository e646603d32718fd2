"""Helpers for building small test tables and message logs, and for comparing results."""

import itertools
import json
import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwake.model import TABLE_SCHEMAS
from cartwake.operators.sequences import SLICE_ROWS_SETTING
from cartwake.sources.messages import FileLog
from cartwake.storage import BROADCAST_ROWS_SETTING
from cartwake.streaming.consumer import Consumer, await_queries

NOON = datetime(2025, 6, 1, 12, tzinfo=UTC)

LARGE_SCALE_CONF = {
    SLICE_ROWS_SETTING: "8",
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ids = itertools.count()


def make_timestamp(minutes: float = 0, seconds: float = 0, micros: int = 0) -> datetime:
    return NOON + timedelta(minutes=minutes, seconds=seconds, microseconds=micros)


def item(product: str) -> str:
    return f"https://shop.example/item/{product}"


def make_payload(
    time: datetime | None, action_type="click", target="button", value="v", url="/"
):
    iso_timestamp = time and time.isoformat().replace("+00:00", "Z")
    fields = {"action_type": action_type, "target": target, "value": value, "url": url}
    return json.dumps({"shopping_timestamp": iso_timestamp, **fields}).encode()


def make_message(
    value: bytes | None,
    topic="page_loaded",
    visitor=None,
    offset=None,
    partition=0,
    arrival=NOON,
) -> dict:
    return {
        "msg_offset": next(_ids) if offset is None else offset,
        "topic": topic,
        "msg_partition": partition,
        "msg_key": visitor and visitor.encode(),
        "msg_value": value,
        "msg_timestamp": arrival,
        "timestamp_type": 1,
    }


def event(
    time: datetime | None,
    action_type="click",
    topic="page_loaded",
    visitor=None,
    **fields,
):
    return make_message(make_payload(time, action_type, **fields), topic, visitor)


def make_action(session_id: int, step_no: int, topic="page_loaded", **columns) -> dict:
    ids = {"action_id": next(_ids), "session_id": session_id, "step_no": step_no}
    return {**ids, "topic": topic, **columns}


def to_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_table_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table_name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append rows to each named table in `folder` as a new Parquet file."""
    for table_name, rows in tables.items():
        path = folder / f"{table_name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        temp_path = path / "_draft"
        pq.write_table(to_arrow(table_name, rows), temp_path)
        temp_path.rename(path / f"{next(_ids)}.parquet")
    return str(folder)


def read_rows(folder: Path, table_name: str) -> list[dict]:
    return pq.read_table(folder / f"{table_name}.parquet").to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(result: DataFrame | pa.Table | list[tuple], *columns: str) -> Counter:
    """Return a multiset of rows for comparisons that ignore row order and float rounding errors."""
    if isinstance(result, DataFrame):
        result = result.select(*columns or "*").toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in result)


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, datetime) and not value.tzinfo:
        return value.replace(tzinfo=UTC)
    return value


class LogHarness:
    """Streaming test harness with an append-only message log, a consumer and an output path."""

    def __init__(self, spark, folder: Path):
        self._folder = folder
        self.path = str(folder / "topic_messages.parquet")
        self.output = str(folder / "output")
        self.consumer = Consumer(spark, FileLog(self.path), str(folder / "checkpoint"))
        Path(self.path).mkdir()

    def add(self, *messages: dict) -> None:
        write_tables(self._folder, topic_messages=list(messages))

    def run(self, start_job, sink, *messages: dict):
        """Append `messages`, start the job from its checkpoint and wait for it to terminate."""
        if messages:
            self.add(*messages)
        query = start_job(self.consumer, sink)
        await_queries(query)
        return query


def crash_once_after(sink, method_name: str, call_no: int = 1) -> None:
    """Patch a sink to raise after write `call_no` succeeds, simulating a crash before commit."""
    original_write = getattr(sink, method_name)
    call_counter = itertools.count(1)

    def write_and_crash(*args):
        original_write(*args)
        if next(call_counter) == call_no:
            raise ConnectionError("crash before the commit")

    setattr(sink, method_name, write_and_crash)
