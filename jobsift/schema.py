"""Declared schemas: postings are never read with schema inference."""

from pyspark.sql import types as T

# The nine posting columns, in file order; CSV cells bind to them by position.
POSTING_COLUMNS = [
    "id",
    "job_name",
    "work_demand",
    "company_local",
    "company_name",
    "guimo",
    "job_salary",
    "job_salary_fif",
    "demand",
]

POSTING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("work_demand", T.StringType()),
        T.StructField("company_local", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("guimo", T.StringType()),
        T.StructField("job_salary", T.FloatType()),
        T.StructField("job_salary_fif", T.BooleanType()),
        T.StructField("demand", T.StringType()),
    ]
)

# Payload of a change message: the posting columns except the id.
PAYLOAD_COLUMNS = POSTING_COLUMNS[1:]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("posting_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
    + [f for f in POSTING_SCHEMA.fields if f.name != "id"]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Parsed landed lines: where each row came from, then the nine posting columns.
PARSED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("input", T.StringType()),
    ]
    + list(POSTING_SCHEMA.fields)
)

_POSTINGS_DDL = (
    "id string, job_name string, work_demand string, company_local string, company_name string, "
    "guimo string, job_salary float, job_salary_fif boolean, demand string"
)

# Column names, order and types of the seven saved report tables.
REPORT_SCHEMAS = {
    "web": _POSTINGS_DDL,
    "java": _POSTINGS_DDL,
    "bigdata": _POSTINGS_DDL,
    "avg_salary": "id bigint, job_name string, average_job_salary double",
    "max_min_salary": "id bigint, company_local string, job_name string, max_salary float, min_salary float",
    "job_count": "id bigint, company_local string, job_name string, job_count bigint",
    "job_order_salary": "id bigint, job_name string, job_salary float",
}
