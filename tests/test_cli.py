"""The command line runs a refresh in the current session."""

from __future__ import annotations

from jobsift.__main__ import main


def test_refresh_command(spark, sf001, capsys):
    main(["--no-tune", "refresh", "--data-dir", sf001, "--database", "test_cli", "--reports", "web", "avg_salary"])
    out = capsys.readouterr().out
    assert "avg_salary" in out and "web" in out
    assert spark.catalog.tableExists("test_cli.avg_salary")


def test_csv_files_command(spark, data_root, tmp_path, capsys):
    import pandas as pd

    from tests.test_landed_files import _write_files

    _write_files(pd.read_parquet(f"{data_root}/odd/posting_lines.parquet"), tmp_path)
    main(["--no-tune", "csv", "--files", "--data-dir", str(tmp_path), "--database", "test_cli_files"])
    out = capsys.readouterr().out
    assert "job_order_salary" in out
    assert spark.table("test_cli_files.bigdata").count() > 0


def test_publish_command_uses_environment_settings(spark, sf001, monkeypatch, capsys):
    from jobsift.plans import exports
    from tests.test_jdbc import _FakeDatabase

    fake = _FakeDatabase()
    monkeypatch.setattr(exports, "write_jdbc", fake.write)
    monkeypatch.setattr(exports, "read_jdbc", fake.read)
    # Made-up connection settings for the test.
    monkeypatch.setenv("JOBSIFT_JDBC_URL", "jdbc:mysql://db.example:3306/jobs")
    main(["--no-tune", "refresh", "--data-dir", sf001, "--database", "test_cli_publish"])
    main(["publish", "--database", "test_cli_publish"])
    assert set(fake.tables) == {"web", "java", "bigdata", "avg_salary", "max_min_salary", "job_count", "job_order_salary"}
    assert "job_order_salary" in capsys.readouterr().out
