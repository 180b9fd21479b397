"""Relational database sink over JDBC.

Connection settings come from the caller or from the environment
(``JOBSIFT_JDBC_URL``, ``JOBSIFT_JDBC_DRIVER``, ``JOBSIFT_JDBC_USER``,
``JOBSIFT_JDBC_PASSWORD``); the password never appears in ``repr`` or logs.
Writes are batched and run in parallel, one connection per partition.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

ENV_PREFIX = "JOBSIFT_JDBC_"
MYSQL_DRIVER = "com.mysql.cj.jdbc.Driver"


@dataclass(frozen=True)
class JdbcTarget:
    """Where and how to connect; ``password`` is hidden from ``repr``."""

    url: str
    driver: str = MYSQL_DRIVER
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    batch_size: int = 10_000
    num_partitions: int | None = None

    @classmethod
    def from_env(cls, **overrides) -> JdbcTarget:
        """Build a target from ``JOBSIFT_JDBC_*`` variables; keyword arguments win."""
        env = {
            "url": os.environ.get(ENV_PREFIX + "URL"),
            "driver": os.environ.get(ENV_PREFIX + "DRIVER", MYSQL_DRIVER),
            "user": os.environ.get(ENV_PREFIX + "USER"),
            "password": os.environ.get(ENV_PREFIX + "PASSWORD"),
        }
        env.update({k: v for k, v in overrides.items() if v is not None})
        if not env["url"]:
            raise ValueError(f"no JDBC URL: pass url= or set {ENV_PREFIX}URL")
        return cls(**env)

    def options(self, table: str) -> dict[str, str]:
        opts = {"url": self.url, "driver": self.driver, "dbtable": table, "batchsize": str(self.batch_size)}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.num_partitions is not None:
            opts["numPartitions"] = str(self.num_partitions)
        return opts


def write_jdbc(
    df: DataFrame, target: JdbcTarget, table: str, mode: str = "overwrite", truncate: bool = False
) -> None:
    """Write ``df`` to a database table.  ``overwrite`` replaces the table
    (``truncate=True`` keeps its definition and indexes); ``append`` adds rows
    and creates the table when it is missing."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    writer = df.write.format("jdbc").options(**target.options(table)).mode(mode)
    if truncate:
        writer = writer.option("truncate", "true")
    writer.save()


def read_jdbc(spark: SparkSession, target: JdbcTarget, table: str) -> DataFrame:
    """Read a whole database table back."""
    return spark.read.format("jdbc").options(**target.options(table)).load()
