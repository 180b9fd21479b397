"""Reference SQL for the seven reports, used by the tests to check the DataFrame
plans.  Written for DuckDB over views named after the input tables; the mean is
rounded through a decimal of its shortest text so halves round away from zero
as Spark's ``round`` does."""



def rounded_mean_sql(column: str) -> str:
    """DuckDB text of the mean rounded to two decimals, halves away from zero."""
    mean = f"AVG(CAST({column} AS DOUBLE))"
    return (
        f"CASE WHEN isnan({mean}) THEN {mean} "
        f"ELSE CAST(ROUND(CAST(CAST({mean} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END"
    )


WEB_POSTINGS_SQL = "SELECT * FROM job_postings WHERE job_name = 'web'"

JAVA_POSTINGS_SQL = "SELECT * FROM job_postings WHERE job_name = 'Java'"

BIGDATA_POSTINGS_SQL = "SELECT * FROM demo_postings WHERE job_name = '大数据'"

AVG_SALARY_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY job_name NULLS FIRST) AS id, job_name,
       {rounded_mean_sql("job_salary")} AS average_job_salary
FROM job_postings GROUP BY job_name
"""

MAX_MIN_SALARY_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY company_local NULLS FIRST, job_name NULLS FIRST) AS id,
       company_local, job_name, MAX(job_salary) AS max_salary, MIN(job_salary) AS min_salary
FROM job_postings GROUP BY company_local, job_name
"""

JOB_COUNT_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY company_local NULLS FIRST, job_name NULLS FIRST) AS id,
       company_local, job_name, COUNT(*) AS job_count
FROM job_postings GROUP BY company_local, job_name
"""

JOB_ORDER_SALARY_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY job_salary DESC NULLS LAST, job_name NULLS FIRST) AS id,
       job_name, job_salary
FROM job_postings
"""

TOP_SALARY_PREVIEW_SQL = f"SELECT * FROM ({JOB_ORDER_SALARY_SQL}) WHERE id <= 20"

REFRESH_ALL_REPORTS_SQL = f"""
SELECT 'web' AS table_name, COUNT(*) AS row_count FROM ({WEB_POSTINGS_SQL})
UNION ALL SELECT 'java', COUNT(*) FROM ({JAVA_POSTINGS_SQL})
UNION ALL SELECT 'bigdata', COUNT(*) FROM ({BIGDATA_POSTINGS_SQL})
UNION ALL SELECT 'avg_salary', COUNT(*) FROM ({AVG_SALARY_SQL})
UNION ALL SELECT 'max_min_salary', COUNT(*) FROM ({MAX_MIN_SALARY_SQL})
UNION ALL SELECT 'job_count', COUNT(*) FROM ({JOB_COUNT_SQL})
UNION ALL SELECT 'job_order_salary', COUNT(*) FROM ({JOB_ORDER_SALARY_SQL})
"""
