"""Employee queries: salary windows, name text functions and name unions.

Salary windows use ``value_window``: rows are first counted per
(department, salary), the window runs over those counts, and the result is
joined back. A department holding a third of all employees therefore never
lands in one sorting task; only its distinct salaries do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import text
from quarry.operators import sets, windows
from quarry.sources.files import read_table


def _department(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employee_department")


def _demo(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employee_demo")


def salary_rank_in_department(spark: SparkSession, folder: str) -> DataFrame:
    """Rank by salary within each department (ascending, NULL first), gaps after ties."""
    return windows.value_window(_department(spark, folder), "rank", "salary_rank", ["department"], "salary")


def salary_dense_rank_in_department(spark: SparkSession, folder: str) -> DataFrame:
    """Rank by salary within each department without gaps after ties."""
    return windows.value_window(
        _department(spark, folder), "dense_rank", "salary_dense_rank", ["department"], "salary"
    )


def first_salary_in_department(spark: SparkSession, folder: str) -> DataFrame:
    """The department's first salary in ascending order (NULL when it has a NULL salary)."""
    return windows.value_window(_department(spark, folder), "first_value", "first_salary", ["department"], "salary")


def last_tied_salary_in_department(spark: SparkSession, folder: str) -> DataFrame:
    """Last value over the default growing frame: the salary of the last row tied with this one."""
    return windows.value_window(_department(spark, folder), "last_value", "last_salary", ["department"], "salary")


def running_salary_total_in_department(spark: SparkSession, folder: str) -> DataFrame:
    """Running salary total in ascending salary order, tied salaries entering together."""
    return windows.value_window(
        _department(spark, folder), "running_sum", "running_total", ["department"], "salary"
    )


def top_salaries_per_department(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Rows holding one of the top-k salaries of their department, ties and repeats included."""
    rows = _department(spark, folder).where(F.col("salary").isNotNull())
    return windows.top_k_by_value(rows, ["department"], "salary", k, "salary_rank", ascending=False)


def employee_name_case(spark: SparkSession, folder: str) -> DataFrame:
    """Lower- and upper-case forms of each employee name."""
    return _department(spark, folder).select(
        "employee_name",
        text.lower("employee_name").alias("name_lower"),
        text.upper("employee_name").alias("name_upper"),
    )


# Vowel mapping for names: a, e and i become capitals; o and u have no counterpart and are deleted.
VOWEL_SOURCE = "aeiou"
VOWEL_TARGET = "AEI"


def employee_name_reverse_translate(spark: SparkSession, folder: str) -> DataFrame:
    """Names reversed, and names with vowels mapped character by character."""
    return _department(spark, folder).select(
        "employee_name",
        text.reverse("employee_name").alias("name_reversed"),
        text.translate("employee_name", VOWEL_SOURCE, VOWEL_TARGET).alias("name_translated"),
    )


def employee_name_trim(spark: SparkSession, folder: str) -> DataFrame:
    """First names without leading, trailing, or both-end spaces."""
    return _demo(spark, folder).select(
        "first_name",
        text.ltrim("first_name").alias("name_ltrim"),
        text.rtrim("first_name").alias("name_rtrim"),
        text.trim("first_name").alias("name_trim"),
    )


def department_prefix_concat(spark: SparkSession, folder: str, label: str = "DEPT-") -> DataFrame:
    """Department names prefixed with a fixed label."""
    return _department(spark, folder).select(
        "employee_name", "department", text.prefix("department", label).alias("dept_label")
    )


def pin_code_padding(spark: SparkSession, folder: str) -> DataFrame:
    """Six-digit pin codes restored with leading zeros; last names padded or cut to 12 characters."""
    return _demo(spark, folder).select(
        "first_name",
        "pin_code",
        text.lpad(F.col("pin_code").cast("string"), 6, "0").alias("pin_text"),
        "last_name",
        text.rpad("last_name", 12, ".").alias("last_padded"),
    )


def employee_names_union_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct first name found in either employee table."""
    left = _department(spark, folder).select(F.col("employee_name").alias("name"))
    right = _demo(spark, folder).select("first_name")
    return sets.union_tables(left, right, distinct=True)


SALARY_RANK_IN_DEPARTMENT_SQL = """
SELECT employee_name, department, salary,
       CAST(RANK() OVER (PARTITION BY department ORDER BY salary ASC NULLS FIRST) AS INTEGER) AS salary_rank
FROM employee_department
"""

SALARY_DENSE_RANK_IN_DEPARTMENT_SQL = """
SELECT employee_name, department, salary,
       CAST(DENSE_RANK() OVER (PARTITION BY department ORDER BY salary ASC NULLS FIRST) AS INTEGER)
         AS salary_dense_rank
FROM employee_department
"""

FIRST_SALARY_IN_DEPARTMENT_SQL = """
SELECT employee_name, department, salary,
       FIRST_VALUE(salary) OVER (PARTITION BY department ORDER BY salary ASC NULLS FIRST) AS first_salary
FROM employee_department
"""

LAST_TIED_SALARY_IN_DEPARTMENT_SQL = """
SELECT employee_name, department, salary,
       LAST_VALUE(salary) OVER (PARTITION BY department ORDER BY salary ASC NULLS FIRST
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_salary
FROM employee_department
"""

RUNNING_SALARY_TOTAL_IN_DEPARTMENT_SQL = """
SELECT employee_name, department, salary,
       CAST(SUM(salary) OVER (PARTITION BY department ORDER BY salary ASC NULLS FIRST
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM employee_department
"""

TOP_SALARIES_PER_DEPARTMENT_SQL = """
SELECT employee_name, department, salary, salary_rank FROM (
  SELECT employee_name, department, salary,
         CAST(RANK() OVER (PARTITION BY department ORDER BY salary DESC) AS INTEGER) AS salary_rank
  FROM employee_department WHERE salary IS NOT NULL
) WHERE salary_rank <= 3
"""

EMPLOYEE_NAME_TRIM_SQL = """
SELECT first_name, LTRIM(first_name, ' ') AS name_ltrim, RTRIM(first_name, ' ') AS name_rtrim,
       TRIM(first_name, ' ') AS name_trim
FROM employee_demo
"""

DEPARTMENT_PREFIX_CONCAT_SQL = """
SELECT employee_name, department, 'DEPT-' || department AS dept_label FROM employee_department
"""

PIN_CODE_PADDING_SQL = """
SELECT first_name, pin_code, LPAD(CAST(pin_code AS VARCHAR), 6, '0') AS pin_text,
       last_name, RPAD(last_name, 12, '.') AS last_padded
FROM employee_demo
"""

EMPLOYEE_NAMES_UNION_DISTINCT_SQL = """
SELECT employee_name AS name FROM employee_department UNION SELECT first_name FROM employee_demo
"""

EMPLOYEE_NAME_REVERSE_TRANSLATE_SQL = """
SELECT employee_name, REVERSE(employee_name) AS name_reversed,
       TRANSLATE(employee_name, 'aeiou', 'AEI') AS name_translated
FROM employee_department
"""

EMPLOYEE_NAME_CASE_SQL = """
SELECT employee_name, LOWER(employee_name) AS name_lower, UPPER(employee_name) AS name_upper FROM employee_department
"""
