"""Publishing the Bronze, Silver and Gold layers as named catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.operators import analytics as A
from tagmart.plans.gold_jobs import gold_tables, narrow_postings
from tagmart.plans.silver_jobs import clean_postings
from tagmart.sources.tables import new_run_folder, read_table

#: Published names that differ from the Gold table's own.
PUBLISHED_AS = {"co_occurrence": "co_occurence"}


def publish(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Point the catalog table ``schema.table`` at a new copy of ``df`` under ``folder`` and return it read by name.

    The files of an earlier copy stay where they are, so jobs still reading them finish.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.split('.')[0]}")
    df.write.mode("overwrite").format("parquet").option("path", f"{folder}/{name}").saveAsTable(name)
    return spark.table(name)


def publish_catalog_tables(spark: SparkSession, root: str, profile_id: int | None = None) -> DataFrame:
    """Replace ``bronze.jobs``, ``silver.jobs`` and the six ``gold`` tables; one row per table with its row count.

    Each layer is built from the one before it as read from the catalog. ``profile_id`` defaults to the smallest.
    """
    folder = new_run_folder(spark, "catalog")
    bronze = publish(read_table(spark, root, "job_postings"), "bronze.jobs", folder)
    silver = publish(clean_postings(bronze), "silver.jobs", folder)
    profile = A.profile_skills(read_table(spark, root, "skill_profiles"), profile_id)
    names = ["bronze.jobs", "silver.jobs"]
    for table, rows in gold_tables(narrow_postings(silver), profile).items():
        names.append(f"gold.{PUBLISHED_AS.get(table, table)}")
        publish(rows, names[-1], folder)
    counts = [(*name.split("."), spark.table(name).count()) for name in names]
    return spark.createDataFrame(counts, "schema_name string, table_name string, row_count bigint")
