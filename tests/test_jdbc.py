"""JDBC settings: taken from the caller or the environment, password hidden."""

from __future__ import annotations

import pytest

from jobsift.sources.jdbc import JdbcTarget


def test_target_from_environment_hides_password(monkeypatch):
    # Made-up connection settings for the test.
    monkeypatch.setenv("JOBSIFT_JDBC_URL", "jdbc:mysql://db.example:3306/jobs")
    monkeypatch.setenv("JOBSIFT_JDBC_USER", "reporter")
    monkeypatch.setenv("JOBSIFT_JDBC_PASSWORD", "not-a-real-secret")
    target = JdbcTarget.from_env()
    assert "not-a-real-secret" not in repr(target)
    opts = target.options("avg_salary")
    assert opts["dbtable"] == "avg_salary" and opts["password"] == "not-a-real-secret"
    assert opts["driver"] == "com.mysql.cj.jdbc.Driver"


def test_caller_settings_win(monkeypatch):
    monkeypatch.setenv("JOBSIFT_JDBC_URL", "jdbc:mysql://db.example:3306/jobs")
    target = JdbcTarget.from_env(url="jdbc:postgresql://other.example/jobs", driver="org.postgresql.Driver")
    assert target.url.startswith("jdbc:postgresql") and target.driver == "org.postgresql.Driver"


def test_missing_url_fails(monkeypatch):
    monkeypatch.delenv("JOBSIFT_JDBC_URL", raising=False)
    with pytest.raises(ValueError):
        JdbcTarget.from_env()


def test_export_of_missing_catalog_table_fails_clearly(spark):
    from jobsift.plans.exports import export_table

    target = JdbcTarget(url="jdbc:mysql://db.example:3306/jobs")
    with pytest.raises(LookupError, match="does not exist"):
        export_table(spark, "web", target, database="never_created_db")


class _FakeDatabase:
    """Stands in for a database in this test: keeps written DataFrames by table name."""

    def __init__(self):
        self.tables = {}
        self.writes = []

    def write(self, df, target, table, mode="overwrite", truncate=False):
        self.writes.append((table, mode))
        rows = df.collect()
        if mode == "append" and table in self.tables:
            rows = self.tables[table][1] + rows
        self.tables[table] = (df.schema, rows)

    def read(self, spark, target, table):
        schema, rows = self.tables[table]
        return spark.createDataFrame(rows, schema)


def test_publish_all_reports_overwrites_each_table(spark, sf001, monkeypatch):
    from jobsift.plans import exports, reports

    fake = _FakeDatabase()
    monkeypatch.setattr(exports, "write_jdbc", fake.write)
    monkeypatch.setattr(exports, "read_jdbc", fake.read)
    saved = {r.table_name: r.row_count for r in reports.refresh_all_reports(spark, sf001, "test_publish").collect()}
    target = JdbcTarget(url="jdbc:mysql://db.example:3306/jobs")
    for _ in range(2):
        published = {r.table_name: r.row_count for r in exports.publish_all_reports(spark, target, "test_publish").collect()}
        assert published == saved
    assert {mode for _, mode in fake.writes} == {"overwrite"}
    back = exports.export_append(spark, "job_count", target, database="test_publish")
    assert back.count() == 2 * saved["job_count"]


def test_publish_reports_missing_tables(spark, sf001, monkeypatch):
    import pytest

    from jobsift.plans import exports, reports

    fake = _FakeDatabase()
    monkeypatch.setattr(exports, "write_jdbc", fake.write)
    monkeypatch.setattr(exports, "read_jdbc", fake.read)
    reports.refresh_all_reports(spark, sf001, "test_publish_partial", reports=["web", "avg_salary"])
    with pytest.raises(LookupError, match="java"):
        exports.publish_all_reports(spark, JdbcTarget(url="jdbc:mysql://db.example/jobs"), "test_publish_partial")
    assert set(fake.tables) == {"web", "avg_salary"}
