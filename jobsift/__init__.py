"""jobsift: batch and streaming analytics over job postings on Apache Spark.

The package reads posting extracts (Parquet tables or landed CSV files), builds
the category extracts and salary/count reports, keeps a current posting table
from a change stream, and publishes results to catalog tables and JDBC
databases.  Everything runs as Spark DataFrame plans; the caller owns the
``SparkSession``.
"""

__version__ = "0.1.0"
