"""Build small input tables (one Parquet file per table) for tests."""

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = datetime.timezone.utc


def write_table(folder: str, name: str, columns: dict, schema: pa.Schema) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.table(columns, schema=schema), os.path.join(folder, f"{name}.parquet"))


ACTION_LOG = pa.schema([("record_id", pa.int64()), ("file_name", pa.string()),
                        ("ingested_at", pa.timestamp("us", tz="UTC")), ("line", pa.string())])
PAGE_FLOWS = pa.schema([("flow_id", pa.int64()), ("flow_name", pa.string()), ("path", pa.string())])
TEXT_LINES = pa.schema([("line_id", pa.int64()), ("arrived_at", pa.timestamp("us", tz="UTC")),
                        ("source", pa.string()), ("value", pa.string())])


def action_log(folder: str, lines: list[str], start: datetime.datetime | None = None,
               step: datetime.timedelta = datetime.timedelta(minutes=1)) -> None:
    start = start or datetime.datetime(2024, 1, 1, tzinfo=UTC)
    write_table(folder, "action_log", {
        "record_id": list(range(1, len(lines) + 1)),
        "file_name": ["test.log"] * len(lines),
        "ingested_at": [start + i * step for i in range(len(lines))],
        "line": lines,
    }, ACTION_LOG)
