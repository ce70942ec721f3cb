"""SQL reports over the keyed tables.

Reports are plain Spark SQL over the store's tables registered as views, so
Catalyst plans them with the scans: only the columns a statement names are
read, and aggregates combine partially before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyshelf.sources.catalog import store_table
from keyshelf.sources.sql import run_sql

# Headcount and salary total per department, with the department's name.
DEPT_HEADCOUNT_SQL = """
SELECT e.dept, any_value(d.dept_name) AS dept_name, count(*) AS n_emp, sum(e.salary) AS total_salary
FROM emp e LEFT JOIN departments d ON e.dept = d.dept_code
GROUP BY e.dept
"""


def dept_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Run the headcount statement over ``emp`` and ``departments``.

    ``departments`` has one row per code, so the join does not multiply rows;
    Spark broadcasts it when its estimated size is under the join threshold.
    """
    return run_sql(spark, DEPT_HEADCOUNT_SQL,
                   emp=store_table(spark, folder, "emp"),
                   departments=store_table(spark, folder, "departments"))
