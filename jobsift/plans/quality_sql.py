"""Reference SQL (DuckDB) for the data-quality reports that SQL can state."""

from jobsift.schema import POSTING_COLUMNS

_COLS = ", ".join(POSTING_COLUMNS)

DEDUP_POSTINGS_SQL = f"SELECT DISTINCT {_COLS} FROM job_postings"

DUPLICATE_ID_REPORT_SQL = f"""
SELECT id, SUM(copies) AS rows_count, COUNT(*) AS versions, COUNT(*) = 1 AS exact_copies_only
FROM (SELECT {_COLS}, COUNT(*) AS copies FROM job_postings WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY id HAVING SUM(copies) >= 2
"""


def _profile(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS row_count, "
        f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        + ("COUNT(*) FILTER (WHERE isnan(job_salary))" if c == "job_salary" else "0")
        + f" AS nan_count FROM {table}"
        for c in POSTING_COLUMNS
    )


NULL_PROFILE_SQL = _profile("job_postings") + " UNION ALL " + _profile("demo_postings")

_SAME = " AND ".join(f"m.{c} IS NOT DISTINCT FROM d.{c}" for c in POSTING_COLUMNS)

DEMO_ALL_RECONCILIATION_SQL = f"""
SELECT status, COUNT(*) AS demo_rows FROM (
  SELECT CASE
           WHEN EXISTS (SELECT 1 FROM job_postings m WHERE {_SAME}) THEN 'same'
           WHEN d.id IS NOT NULL AND EXISTS (SELECT 1 FROM job_postings m WHERE m.id = d.id) THEN 'changed'
           ELSE 'only_demo' END AS status
  FROM demo_postings d)
GROUP BY status
"""
