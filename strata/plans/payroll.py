"""Payroll reports over the employee roster.

Money arrives as text (``$150000.50``); it is parsed to exact decimals once,
summed as decimals and only turned into a double at the end. Both the annual
and the annualized hourly figures are computed in one scan, so every report
reads the roster once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.functions.money import annualize, currency_amount, whole_dollars
from strata.operators.relational import mean_of_means, top_k_per_group
from strata.operators.tables import declare_table, replace_contents
from strata.session import fresh_path, read_table
from strata.sources.files import register_csv_table

EMPLOYEE_COLUMNS_DDL = ("name string, title string, dept string, full_or_part string, "
                        "pay_basis string, hours int, annual_salary string, hourly_rate string")


def with_pay(employees: DataFrame) -> DataFrame:
    """Add ``annual`` (parsed salary) and ``annualized`` (rate x hours x 52)."""
    return (employees.withColumn("annual", currency_amount(F.col("annual_salary")))
            .withColumn("annualized", annualize(currency_amount(F.col("hourly_rate"), "decimal(20,8)"), F.col("hours"))))


def max_pay_by_department(employees: DataFrame) -> DataFrame:
    """Highest annual or annualized pay per department, exact to the cent."""
    paid = with_pay(employees)
    return paid.groupBy("dept").agg(
        F.greatest(F.max("annual"), F.max("annualized")).cast("decimal(18,2)").alias("max_pay"))


def mean_pay_by_department(employees: DataFrame) -> DataFrame:
    """Unweighted mean of the department's mean salary and mean annualized pay."""
    def exact_mean(col: str) -> Column:
        return F.sum(col).cast("double") / F.count(col)
    paid = with_pay(employees)
    return paid.groupBy("dept").agg(
        mean_of_means(exact_mean("annual"), exact_mean("annualized")).alias("mean_pay"))


def earners_above(employees: DataFrame, dept: str = "AVIATION", above: int = 150000) -> DataFrame:
    """Rows of ``dept`` whose whole-dollar salary is strictly above ``above``."""
    return (employees.where((F.col("dept") == dept) & (whole_dollars(F.col("annual_salary")) > above))
            .select("name", "annual_salary", "dept"))


def top_earners(employees: DataFrame) -> DataFrame:
    """Every row holding its department's highest whole-dollar salary (ties kept).

    A ``rank() <= 1`` window lets Spark keep only each task's local leaders
    before the shuffle (a partial group limit), so even a department holding a
    third of the roster moves just its tied top rows.
    """
    salaried = employees.withColumn("_whole", whole_dollars(F.col("annual_salary"))) \
        .where(F.col("_whole").isNotNull())
    leaders = top_k_per_group(salaried, ["dept"], 1, F.col("_whole").desc(), ties=True)
    return leaders.select("name", "annual_salary", "title", "dept")


def basis_summary(employees: DataFrame) -> DataFrame:
    """Per department and pay basis: head count, paid count and total yearly pay."""
    paid = with_pay(employees)
    yearly = (F.when(F.col("pay_basis") == "Salary", F.col("annual"))
              .when(F.col("pay_basis") == "Hourly", F.col("annualized")))
    return paid.withColumn("_yearly", yearly).groupBy("dept", "pay_basis").agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.count("_yearly").alias("n_paid"),
        F.sum("_yearly").cast("decimal(28,2)").alias("total_pay"))


def load_employee_table(spark: SparkSession, table: str, source_dir: str, tables: str, loads: int = 1) -> DataFrame:
    """Load CSV payroll files into the lasting table ``table`` under ``tables``, replacing earlier loads.

    The files are exposed through a CSV-backed staging view with the declared
    columns (one header line skipped per file). The table outlives the session, and
    a load that fails leaves the earlier contents in place. Empty text is read as null.
    """
    staging = f"{table}_csv"
    register_csv_table(spark, staging, EMPLOYEE_COLUMNS_DDL, source_dir, header=True)
    cleaned = spark.table(staging).select(*[
        F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c)
        for c, t in spark.table(staging).dtypes])
    declare_table(spark, tables, table, EMPLOYEE_COLUMNS_DDL)
    for _ in range(loads):
        loaded = replace_contents(spark, tables, table, cleaned)
    return loaded


# ---------------------------------------------------------------- queries

def _employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "employees")


def department_max_pay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest annual or annualized hourly pay per department, highest first."""
    return max_pay_by_department(_employees(spark, base_dir)).orderBy(F.col("max_pay").desc())


def department_mean_pay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per department, the mean of its mean salary and mean annualized pay, highest first."""
    return mean_pay_by_department(_employees(spark, base_dir)).orderBy(F.col("mean_pay").desc())


def high_earners(spark: SparkSession, base_dir: str) -> DataFrame:
    """AVIATION employees whose whole-dollar salary is above 150000."""
    return earners_above(_employees(spark, base_dir))


def top_earners_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every employee holding the department's highest whole-dollar salary."""
    return top_earners(_employees(spark, base_dir))


def payroll_basis_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Head count, paid count and total yearly pay per department and pay basis."""
    return basis_summary(_employees(spark, base_dir))


def employee_table_from_csv(spark: SparkSession, csv_dir: str, table: str = "payroll") -> DataFrame:
    """Load exported payroll CSV files into a fresh table twice; return its rows."""
    return load_employee_table(spark, table, csv_dir, fresh_path(spark, table), loads=2)


# ---------------------------------------------------------------- the same results in SQL (DuckDB)

_PAY_SQL = """
SELECT *, TRY_CAST(substr(annual_salary, 2) AS DECIMAL(18,2)) AS annual,
       CAST(TRY_CAST(substr(hourly_rate, 2) AS DECIMAL(20,8)) * hours * 52 AS DECIMAL(18,2)) AS annualized,
       CAST(trunc(TRY_CAST(substr(annual_salary, 2) AS DECIMAL(38,10))) AS BIGINT) AS whole
FROM employees"""
DEPARTMENT_MAX_PAY_SQL = f"""
SELECT dept, CAST(greatest(max(annual), max(annualized)) AS DECIMAL(18,2)) AS max_pay
FROM ({_PAY_SQL}) GROUP BY dept"""
DEPARTMENT_MEAN_PAY_SQL = f"""
SELECT dept, CASE WHEN s IS NULL THEN h WHEN h IS NULL THEN s ELSE (s + h) / 2 END AS mean_pay
FROM (SELECT dept, CAST(avg(annual) AS DOUBLE) AS s, CAST(avg(annualized) AS DOUBLE) AS h
      FROM ({_PAY_SQL}) GROUP BY dept)"""
HIGH_EARNERS_SQL = f"""
SELECT name, annual_salary, dept FROM ({_PAY_SQL}) WHERE dept = 'AVIATION' AND whole > 150000"""
TOP_EARNERS_BY_DEPARTMENT_SQL = f"""
WITH e AS ({_PAY_SQL}), m AS (SELECT dept, max(whole) AS top FROM e GROUP BY dept)
SELECT e.name, e.annual_salary, e.title, e.dept FROM e JOIN m ON e.dept = m.dept AND e.whole = m.top"""
PAYROLL_BASIS_SUMMARY_SQL = f"""
SELECT dept, pay_basis, count(*) AS n_employees, count(yearly) AS n_paid,
       CAST(sum(yearly) AS DECIMAL(28,2)) AS total_pay
FROM (SELECT *, CASE WHEN pay_basis = 'Salary' THEN annual WHEN pay_basis = 'Hourly' THEN annualized END
                  AS yearly FROM ({_PAY_SQL}))
GROUP BY dept, pay_basis"""
EMPLOYEE_TABLE_LOAD_SQL = """
SELECT nullif(name, '') AS name, nullif(title, '') AS title, nullif(dept, '') AS dept,
       nullif(full_or_part, '') AS full_or_part, nullif(pay_basis, '') AS pay_basis, hours,
       nullif(annual_salary, '') AS annual_salary, nullif(hourly_rate, '') AS hourly_rate
FROM employees"""
