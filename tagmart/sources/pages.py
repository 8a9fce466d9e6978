"""Raw API pages: parse landed response bodies against the declared page schema and flatten them into records.

A landed page is one row: ``response_id, run_id, search_id, page_number, request_cursor, fetched_at, status, body``.
Bodies are parsed once, JVM-side, with :func:`pyspark.sql.functions.from_json` and a declared schema; nothing is
inferred. A body is *readable* when it is valid JSON text holding an object, and a page is *usable* when its status is
200, its body is readable and ``data`` is an array. Absent or mistyped record fields are null, and JSON numbers and
booleans in text fields become their JSON text, exactly as sent.

Spark's JSON reader alone ignores text after the first value, writes ``95000.50`` as ``95000.5`` and turns an object sent in
a text field into its JSON text. So bodies are read as the only element of an array, and those with such values are
rewritten first: numbers get quotes, and texts that could be taken for an object or array get a mark.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagmart.functions.parsing import utc_date
from tagmart.schemas import PAGE_SCHEMA, PAGE_TEXT_SCHEMA, RECORD_FIELDS, RECORD_SCHEMA

HTTP_OK = 200

TEXT_FIELDS = [f.name for f in RECORD_SCHEMA.fields if f.dataType == T.StringType()]
#: A number whose text the reader would change (exponents, closing zeros, many digits), or an object or array in a text
#: field. Texts may hold the same by chance.
NEEDS_CARE = (
    r'(?:":|",|\[)[^"\[\]{}]*(?:\d[eE]|\.\d+0(?!\d)|\d{8}\.|0\.00|\.\d{9}|-0)'
    r'|"(?:' + "|".join(TEXT_FIELDS) + r')"\s*:\s*[\[{]'
)
#: A number and everything in front of it since the last one, where whole strings are passed over.
NUMBER = r'\G((?:[^"\-0-9]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'
#: The opening quote of a text that starts like an object or array, with an escape or with the mark itself.
MARK = "\u2063"
OPENING = r'(?<!\\)"(?=[\[{\\' + MARK + "])"


def _read_only_value(body: Column, schema: T.StructType) -> Column:
    """The one object that a text holds, or null: for no or several values, text after it, or what isn't JSON."""
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    # Bound to a variable, the text is parsed once and not again for every use.
    return F.get(F.transform(F.array(values), lambda own: F.when(F.size(own) == 1, F.get(own, 0))), 0)


def _read_records(body: Column, page: Column | None = None) -> Column:
    """The records of a readable body. An element of ``data`` that isn't an object gives a record of nulls."""
    null_record = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA.fields])
    per_element = F.transform(
        _read_only_value(body, PAGE_TEXT_SCHEMA).getField("data"), lambda e: F.coalesce(F.from_json(e, RECORD_SCHEMA), null_record)
    )
    return F.coalesce((_read_only_value(body, PAGE_SCHEMA) if page is None else page).getField("data"), per_element)


def _read_records_exactly(body: Column) -> Column:
    """Like :func:`_read_records`, with numbers as sent and without objects and arrays in text fields."""
    records = _read_records(F.regexp_replace(F.regexp_replace(body, NUMBER, '$1"$2"'), OPENING, f'"{MARK}'))

    def text(sent: Column) -> Column:
        return F.when(sent.startswith(MARK), F.substring(sent, 2, 2**31 - 1)).when(~sent.rlike(r"^[\[{]"), sent)

    def clean(record: Column) -> Column:
        fields = []
        for f in RECORD_SCHEMA.fields:
            value = record.getField(f.name)
            if f.name in TEXT_FIELDS:
                value = text(value)
            elif f.dataType == T.ArrayType(T.StringType()):
                value = F.transform(value, text)
            elif isinstance(f.dataType, T.ArrayType):
                value = F.transform(value, lambda s: F.when(s.isNotNull(), F.struct(text(s.getField("provider")).alias("provider"))))
            fields.append(value.alias(f.name))
        return F.struct(*fields)

    return F.transform(records, clean)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add the parsed page columns to landed pages.

    Adds ``ingest_date`` (UTC date of ``fetched_at``), ``readable``, ``records`` (the ``data`` array as record
    structs, null unless ``data`` is an array of a readable body), ``record_count`` and ``next_cursor``.

    Page and records are produced by one-row generators, so filters and explodes downstream reuse them instead of
    reparsing the body. Bodies that need a closer look are parsed again.
    """
    body = F.col("body")
    page = F.when(F.json_object_keys(body).isNotNull(), _read_only_value(body, PAGE_SCHEMA))
    records = F.when(body.rlike(NEEDS_CARE), _read_records_exactly(body)).otherwise(_read_records(body, F.col("_page")))
    return (
        pages.withColumn("ingest_date", utc_date(F.col("fetched_at")))
        .select("*", F.inline(F.array(F.struct(page.alias("_page")))))
        .withColumn("readable", F.col("_page").isNotNull())
        .select("*", F.inline(F.array(F.struct(F.when(F.col("readable"), records).alias("records")))))
        .withColumn("record_count", F.when(F.col("records").isNotNull(), F.size("records")))
        .withColumn("next_cursor", F.col("_page.metadata.next_cursor"))
        .drop("_page")
    )


def page_state(status: Column, readable: Column, records: Column) -> Column:
    """Classify a landed page: ``http_error``, ``unreadable``, ``no_data``, ``empty`` or ``ok``."""
    return (
        F.when(status != HTTP_OK, F.lit("http_error"))
        .when(~readable, F.lit("unreadable"))
        .when(records.isNull(), F.lit("no_data"))
        .when(F.size(records) == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def usable_pages(parsed: DataFrame) -> DataFrame:
    """Pages with status 200 whose readable body holds a ``data`` array (empty arrays included)."""
    return parsed.filter((F.col("status") == HTTP_OK) & F.col("records").isNotNull())


def explode_records(parsed: DataFrame, lineage: list[str]) -> DataFrame:
    """One row per element of ``data`` of every usable page: the page's lineage columns, ``position`` and the 21
    record fields. Empty arrays give no rows."""
    exploded = usable_pages(parsed).select(*lineage, F.posexplode("records").alias("position", "rec"))
    return exploded.select(*lineage, F.col("position").cast("int").alias("position"), *[F.col("rec").getField(c).alias(c) for c in RECORD_FIELDS])


def page_records(pages: DataFrame, lineage: list[str] | None = None) -> DataFrame:
    """Parse landed pages and flatten every usable page into records with their lineage."""
    lineage = lineage or ["response_id", "run_id", "search_id", "page_number", "fetched_at", "ingest_date"]
    return explode_records(parse_pages(pages), lineage)


def recency_key() -> Column:
    """Order of record versions: later ``fetched_at``, then greater ``search_id``, ``page_number``, ``position``,
    ``response_id``. A struct so that ``max`` picks the latest version in a single aggregation."""
    return F.struct(
        F.col("fetched_at"), F.col("search_id"), F.col("page_number"), F.col("position"), F.col("response_id")
    )


def as_date(value: date | str) -> date:
    return value if isinstance(value, date) else date.fromisoformat(str(value))


def pages_between(pages: DataFrame, first: date | None = None, last: date | None = None) -> DataFrame:
    """Pages fetched on UTC dates in ``[first, last]``, as a range filter on ``fetched_at`` that reaches the scan."""
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("fetched_at") >= F.lit(datetime.combine(first, time(0), tzinfo=timezone.utc)))
    if last is not None:
        end = datetime.combine(last, time(0), tzinfo=timezone.utc) + timedelta(days=1)
        cond = cond & (F.col("fetched_at") < F.lit(end))
    return pages.filter(cond)
