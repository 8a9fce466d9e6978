"""Landing raw pages as files, one JSON document per page, in a folder per UTC ingest date, and reading them back.

Layout: ``<root>/ingest_date=YYYY-MM-DD/jobs_page_<page>_<fetched YYYY-MM-DDTHH-MM-SSZ>_<response_id>.json``. The
body is written unchanged as UTF-8. Landing runs inside Spark tasks through Arrow's filesystem layer (local, HDFS or
object stores): each file is written under a hidden temporary name in its folder and then renamed, and a file whose
name already exists is left alone, so a landed file is never overwritten or altered and a rerun lands no second copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.functions.parsing import utc_date
from tagmart.sources.pages import HTTP_OK

FILE_NAME_PATTERN = r"^jobs_page_(-?\d+)_(\d{4}-\d{2}-\d{2})T(\d{2})-(\d{2})-(\d{2})Z_(-?\d+)\.json$"
# File names of the plain dated layout, ``<root>/YYYY-MM-DD/jobs_page_<page>_<YYYY-MM-DDTHH-MM-SSZ>.json``.
DATED_FILE_NAME_PATTERN = r"^jobs_page_(-?\d+)_(\d{4}-\d{2}-\d{2})T(\d{2})-(\d{2})-(\d{2})Z\.json$"


def landed_file_name(page_number, fetched_at, response_id):
    """``jobs_page_<page>_<fetched_at in UTC as YYYY-MM-DDTHH-MM-SSZ>_<response_id>.json``."""
    micros = F.unix_micros(fetched_at)
    day = utc_date(fetched_at)
    secs = F.floor((micros % F.lit(86_400_000_000)) / F.lit(1_000_000)).cast("int")
    clock = F.format_string(
        "%02d-%02d-%02d", (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"), secs % 60
    )
    return F.format_string("jobs_page_%d_%sT%sZ_%d.json", page_number, F.date_format(day, "yyyy-MM-dd"), clock, response_id)


def _file_writer(root: str):
    """A function that lands one page's body and returns whether it wasn't there yet."""

    def land(folder: str, name: str, body: str) -> bool:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root) if "://" in root else (pafs.LocalFileSystem(), root)
        directory = f"{base.rstrip('/')}/{folder}"
        final = f"{directory}/{name}"
        if filesystem.get_file_info(final).type != pafs.FileType.NotFound:
            return False
        filesystem.create_dir(directory, recursive=True)
        temp = f"{directory}/.{name}.{uuid.uuid4().hex}.tmp"
        with filesystem.open_output_stream(temp) as out:
            out.write(body.encode("utf-8"))
        if filesystem.get_file_info(final).type != pafs.FileType.NotFound:
            filesystem.delete_file(temp)
            return False
        filesystem.move(temp, final)
        return True

    return land


def landing_manifest(pages: DataFrame, root: str) -> DataFrame:
    """One row per status-200 page, which is landed under ``root`` when its row is computed.

    Bodies are long, so they go to Python by the hundred and not in Arrow batches of ten thousand rows.
    """
    todo = pages.filter(F.col("status") == HTTP_OK).select(
        "response_id",
        utc_date(F.col("fetched_at")).alias("ingest_date"),
        landed_file_name(F.col("page_number"), F.col("fetched_at"), F.col("response_id")).alias("file_name"),
        F.octet_length("body").cast("long").alias("bytes"),
        "body",
    )
    folder = F.concat(F.lit("ingest_date="), F.date_format("ingest_date", "yyyy-MM-dd"))
    land = F.udf(_file_writer(root), "boolean", useArrow=False).asNondeterministic()
    return todo.select("response_id", "ingest_date", "file_name", "bytes", land(folder, "file_name", "body").alias("landed"))


def land_pages(pages: DataFrame, root: str) -> DataFrame:
    """Land every status-200 page under ``root`` and return the manifest of this run (``landed`` is false for pages
    already present). Runs the writes eagerly and returns the manifest as stored next to the files."""
    spark = pages.sparkSession
    path = f"{root.rstrip('/')}/_manifests/{uuid.uuid4().hex}"
    landing_manifest(pages, root).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def read_landed_pages(spark: SparkSession, root: str, ingest_date=None) -> DataFrame:
    """Landed files (optionally of one ingest date) as page rows: ``response_id, page_number, fetched_at, status,
    body, ingest_date, file_name``. The labels come from the file name; landed pages all had status 200."""
    reader = spark.read.option("pathGlobFilter", "jobs_page_*.json")
    raw = reader.text(root, wholetext=True).select("value", "ingest_date", F.col("_metadata.file_name").alias("file_name"))
    if ingest_date is not None:
        raw = raw.filter(F.col("ingest_date") == F.lit(str(ingest_date)).cast("date"))

    def part(i: int):
        return F.regexp_extract("file_name", FILE_NAME_PATTERN, i)

    stamp = F.concat(part(2), F.lit("T"), part(3), F.lit(":"), part(4), F.lit(":"), part(5), F.lit("Z"))
    return raw.select(
        part(6).cast("long").alias("response_id"),
        part(1).cast("int").alias("page_number"),
        F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")).alias("fetched_at"),
        F.lit(HTTP_OK).alias("status"),
        F.col("value").alias("body"),
        "ingest_date",
        "file_name",
    )


def read_dated_pages(spark: SparkSession, root: str, ingest_date) -> DataFrame:
    """One ingest date of the plain dated layout (``<root>/YYYY-MM-DD/jobs_page_<page>_<fetched>.json``, one
    document per file) as page rows: ``page_number, fetched_at, status, body, ingest_date, file_name``. Raises when
    the date has no files."""
    day = str(ingest_date)
    raw = spark.read.option("pathGlobFilter", "jobs_page_*.json").text(f"{root.rstrip('/')}/{day}", wholetext=True)
    raw = raw.select("value", F.col("_metadata.file_name").alias("file_name"))

    def part(i: int):
        return F.regexp_extract("file_name", DATED_FILE_NAME_PATTERN, i)

    stamp = F.concat(part(2), F.lit("T"), part(3), F.lit(":"), part(4), F.lit(":"), part(5), F.lit("Z"))
    return raw.select(
        part(1).cast("int").alias("page_number"),
        F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")).alias("fetched_at"),
        F.lit(HTTP_OK).alias("status"),
        F.col("value").alias("body"),
        F.lit(day).cast("date").alias("ingest_date"),
        "file_name",
    )
