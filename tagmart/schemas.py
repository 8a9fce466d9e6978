"""Declared schemas of the posting record, the API page and the cleaned (Silver) posting.

Pages are always parsed against these schemas, never inferred, so a day whose pages happen to omit a field, or whose
arrays are all empty, still yields the same columns.
"""

from pyspark.sql import types as T

SOURCE_SCHEMA = T.StructType([T.StructField("provider", T.StringType())])

# The 21 fields of a posting record, in table order.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("remote", T.BooleanType()),
        T.StructField("hybrid", T.BooleanType()),
        T.StructField("work_arrangement", T.StringType()),
        T.StructField("date_posted", T.StringType()),
        T.StructField("discovered_at", T.StringType()),
        T.StructField("seniority", T.StringType()),
        T.StructField("employment_statuses", T.ArrayType(T.StringType())),
        T.StructField("salary_string", T.StringType()),
        T.StructField("min_annual_salary_usd", T.StringType()),
        T.StructField("max_annual_salary_usd", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("technology_slugs", T.ArrayType(T.StringType())),
        T.StructField("description", T.StringType()),
        T.StructField("sources", T.ArrayType(SOURCE_SCHEMA)),
        T.StructField("visa_sponsorship", T.StringType()),
    ]
)

RECORD_FIELDS = [f.name for f in RECORD_SCHEMA.fields]

METADATA_SCHEMA = T.StructType([T.StructField("next_cursor", T.StringType())])

# A page parsed in one pass: records as structs.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("data", T.ArrayType(RECORD_SCHEMA)),
        T.StructField("metadata", METADATA_SCHEMA),
    ]
)

# A page whose data elements are kept as JSON text; used when an element is not an object.
PAGE_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("data", T.ArrayType(T.StringType())),
        T.StructField("metadata", METADATA_SCHEMA),
    ]
)

# Landed-page lineage carried next to each record.
PAGE_LINEAGE = ["response_id", "run_id", "search_id", "page_number", "fetched_at"]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("remote", T.BooleanType()),
        T.StructField("hybrid", T.BooleanType()),
        T.StructField("work_arrangement", T.StringType()),
        T.StructField("date_posted", T.TimestampType()),
        T.StructField("discovered_at", T.TimestampType()),
        T.StructField("seniority", T.StringType()),
        T.StructField("salary_string", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("visa_sponsorship", T.StringType()),
        T.StructField("employment_status", T.StringType()),
        T.StructField("technologies", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("min_salary_usd", T.DoubleType()),
        T.StructField("max_salary_usd", T.DoubleType()),
    ]
)

SILVER_FIELDS = [f.name for f in SILVER_SCHEMA.fields]
