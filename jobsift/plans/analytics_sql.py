"""Reference SQL (DuckDB, over views named after the input tables) for the
analytics reports whose result SQL can state exactly."""

from jobsift.plans.reports_sql import rounded_mean_sql

_MEAN = rounded_mean_sql("job_salary")


def _stats_sql(key: str) -> str:
    return f"""
SELECT {key}, COUNT(*) AS postings, COUNT(job_salary) AS salaried, {_MEAN} AS avg_salary,
       MAX(job_salary) AS max_salary, MIN(job_salary) AS min_salary
FROM job_postings GROUP BY {key}
"""


def _salary_by_sql(key: str) -> str:
    return f"""
SELECT {key}, COUNT(*) AS postings, COUNT(job_salary) AS salaried, {_MEAN} AS avg_salary
FROM job_postings GROUP BY {key}
"""


SALARY_STATS_BY_JOB_SQL = _stats_sql("job_name")

SALARY_STATS_BY_LOCATION_SQL = _stats_sql("company_local")

SALARY_BY_EXPERIENCE_SQL = _salary_by_sql("work_demand")

SALARY_BY_COMPANY_SIZE_SQL = _salary_by_sql("guimo")

AVG_SALARY_BY_LOCATION_JOB_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY company_local NULLS FIRST, job_name NULLS FIRST) AS id,
       company_local, job_name, {_MEAN} AS average_job_salary
FROM job_postings GROUP BY company_local, job_name
"""

JOB_COUNT_BY_LOCATION_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY company_local NULLS FIRST) AS id, company_local, COUNT(*) AS job_count
FROM job_postings GROUP BY company_local
"""

POSTINGS_PER_COMPANY_SQL = f"""
SELECT company_name, COUNT(*) AS postings, COUNT(DISTINCT id) AS distinct_ids,
       COUNT(job_salary) AS salaried, {_MEAN} AS avg_salary
FROM job_postings GROUP BY company_name
"""

TOP_COMPANIES_BY_POSTINGS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, company_name) AS rank, company_name, COUNT(*) AS postings
FROM job_postings WHERE company_name IS NOT NULL GROUP BY company_name
QUALIFY rank <= 20
"""

LOCATION_JOB_SHARE_SQL = """
SELECT company_local, job_name, COUNT(*) AS job_count,
       SUM(COUNT(*)) OVER (PARTITION BY company_local) AS location_count,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY company_local) AS share
FROM job_postings GROUP BY company_local, job_name
"""

DISTINCT_COMPANIES_BY_JOB_SQL = """
SELECT job_name, COUNT(DISTINCT company_name) AS companies, COUNT(*) AS postings
FROM job_postings GROUP BY job_name
"""

SALARY_MEDIAN_BY_JOB_SQL = """
SELECT job_name,
       COUNT(job_salary) FILTER (WHERE NOT isnan(job_salary)) AS salaried,
       MEDIAN(CAST(job_salary AS DOUBLE)) FILTER (WHERE NOT isnan(job_salary)) AS median_salary
FROM job_postings GROUP BY job_name
"""

EMPLOYER_SIZE_CONFLICTS_SQL = """
SELECT company_name, COUNT(DISTINCT guimo) AS size_bands, COUNT(*) AS postings,
       COUNT(*) FILTER (WHERE guimo IS NULL) AS null_size
FROM job_postings WHERE company_name IS NOT NULL GROUP BY company_name
HAVING COUNT(DISTINCT guimo) >= 2
"""

SALARY_RANK_WITHIN_JOB_SQL = """
SELECT job_name,
       ROW_NUMBER() OVER (PARTITION BY job_name ORDER BY job_salary DESC NULLS LAST, id ASC NULLS LAST,
                          company_name ASC NULLS LAST, company_local ASC NULLS LAST) AS position,
       id, job_salary, company_name, company_local
FROM job_postings
"""

TOP_PAID_PER_JOB_SQL = f"SELECT * FROM ({SALARY_RANK_WITHIN_JOB_SQL}) WHERE position <= 5"

TOP_PAID_PER_LOCATION_SQL = """
SELECT * FROM (
  SELECT company_local,
         ROW_NUMBER() OVER (PARTITION BY company_local ORDER BY job_salary DESC NULLS LAST, id ASC NULLS LAST,
                            job_name ASC NULLS LAST, company_name ASC NULLS LAST) AS position,
         id, job_name, job_salary, company_name
  FROM job_postings)
WHERE position <= 5
"""

SALARY_GAPS_BY_JOB_SQL = """
SELECT job_name, COUNT(*) AS postings,
       COUNT(*) FILTER (WHERE job_salary IS NULL) AS null_salary,
       COUNT(*) FILTER (WHERE isnan(job_salary)) AS nan_salary,
       COUNT(*) FILTER (WHERE job_salary = 0) AS zero_salary
FROM job_postings GROUP BY job_name
"""
