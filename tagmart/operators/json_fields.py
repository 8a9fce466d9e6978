"""Taking stock of the fields that JSON records really carry, whatever their shape."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Different paths and types that a task counts before it hands them on; records keyed by data have no end of paths.
HELD_FIELDS = 100_000

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} isn't JSON")


def record_fields(record: dict) -> set[tuple[str, str]]:
    """Path and JSON type of every value within a record. ``[]`` stands for an array's elements."""
    found, waiting = set(), [("", record)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((p, TYPES[type(v)]) for p, v in inner)
        waiting += [(p, v) for p, v in inner if isinstance(v, (dict, list))]
    return found


def field_inventory(pages: DataFrame, body: Column, day: Column) -> DataFrame:
    """Every path and JSON type (``path``, ``json_type``) in the records of pages, with ``record_count``, the records that
    have such a value, and the ``first_date`` and ``last_date`` of their pages.

    Records are the objects in ``data``. Bodies that aren't JSON objects with such an array are left out. Tasks count
    their own pages first, so only one row per task and field is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], list] = {}

        def counted() -> pa.RecordBatch:
            rows = [(*field, *numbers) for field, numbers in held.items()]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=schema)

        for batch in batches:
            for text, date in zip(batch.column(0), batch.column(1).to_pylist()):
                try:
                    page = json.loads(text.as_py() or "", parse_constant=_refuse)
                except (ValueError, RecursionError):
                    continue
                data = page.get("data") if isinstance(page, dict) else None
                for record in data if isinstance(data, list) else []:
                    for field in record_fields(record) if isinstance(record, dict) else ():
                        numbers = held.setdefault(field, [0, date, date])
                        numbers[:] = numbers[0] + 1, min(numbers[1], date), max(numbers[2], date)
                if len(held) > HELD_FIELDS:
                    yield counted()
                    held.clear()
        yield counted()

    schema = pa.schema([("path", pa.string()), ("json_type", pa.string()), ("records", pa.int64()), ("first", pa.date32()), ("last", pa.date32())])
    found = pages.select(body.alias("body"), day.alias("day")).mapInArrow(count, "path string, json_type string, records long, first date, last date")
    return found.groupBy("path", "json_type").agg(
        F.sum("records").alias("record_count"), F.min("first").alias("first_date"), F.max("last").alias("last_date")
    )
