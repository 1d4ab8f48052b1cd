"""Audience, catalogue and payroll jobs on hand-built rows with odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from strata.plans import payroll

MEMBERS = "user_id bigint, name string, age int, gender string, occupation string, zip_code string"
VISITS = "name string, url string, visited_at timestamp_ntz"
T = dt.datetime(2010, 1, 1)


def members(spark):
    # Made-up people: a shared name, ages on both band edges, nulls.
    return spark.createDataFrame([
        (1, "Ann", 18, "M", "lawyer", "01234"), (2, "Bob", 25, "M", "lawyer", "A1B2"),
        (3, "Ann", 20, "F", "programmer", None), (4, "Cid", 17, "M", "lawyer", "1"),
        (5, "Dee", 26, "M", "programmer", "2"), (6, "Eve", None, "M", "lawyer", "3"),
        (7, "Fay", 25, "M", "lawyer", "4"), (8, "Gus", 30, None, None, None)], MEMBERS)


def visits(spark):
    rows = [("Ann", "a.example", T), ("Ann", "a.example", T), ("Bob", "b.example", T),
            ("Bob", "b.example/", T), ("Cid", "c.example", T), ("Zed", "z.example", T),
            ("Fay", "b.example", T), ("Dee", "d.example", T)]
    return spark.createDataFrame(rows, VISITS)


def catalogue(spark):
    movies = spark.createDataFrame([
        (1, "Alpha (1990)", "Adventure|Comedy"), (2, "alpha, the \"x\" (1991)", "Adventure||Drama"),
        (3, " Abc (1992)", "Adventure"), (4, "Beta\nline (1993)", None), (5, "Ace (1994)", "(no genres listed)"),
        (6, "Arc (1995)", "Comedy|Comedy")], "movie_id bigint, title string, genres string")
    ratings = spark.createDataFrame([
        (1, 1, 5, "1"), (2, 1, 5, "2"), (1, 2, None, "3"), (1, 3, 5, ""), (1, 4, 5, "4"), (9, 99, 5, "5"),
        (1, 2, 4, "6"), (1, 2, 4, "6")], "user_id bigint, movie_id bigint, rating int, rated_at string")
    return movies, ratings


EMPLOYEES = ("name string, title string, dept string, full_or_part string, pay_basis string, hours int, "
             "annual_salary string, hourly_rate string")


def roster(spark):
    # Made-up payroll rows: cents ties, junk money, empty fields, hourly-only and salaried-only departments.
    return spark.createDataFrame([
        ("A,  X", "T1", "AVIATION", "F", "Salary", None, "$150000.50", ""),
        ("B,  Y", "T2", "AVIATION", "F", "Salary", None, "$150001.00", None),
        ("C,  Z", "T3", "AVIATION", "F", "Salary", None, "$150001.99", None),
        ("D,  W", "T4", "AVIATION", "F", "Salary", None, "$N/A", None),
        ("E,  V", "T5", "AVIATION", "P", "Hourly", 20, "", "$10.00"),
        ("F,  U", "T6", "PARKS", "P", "Hourly", None, None, "$10.00"),
        ("G,  T", "T7", "PARKS", "P", "Hourly", 40, None, "$20.50"),
        ("H,  S", "T8", "LAW", "F", "Salary", None, " $1200.00", None),
        ("I,  R", "T9", "LAW", "F", "Salary", None, "41000.00", None),
    ], EMPLOYEES)


def test_money_rules(spark):
    got = {r.name: tuple(r)[1] for r in payroll.earners_above(roster(spark)).collect()}
    assert set(got) == {"B,  Y", "C,  Z"}  # $150000.50 is 150000 whole dollars


def test_max_and_mean_pay(spark):
    maxes = {r.dept: r.max_pay for r in payroll.max_pay_by_department(roster(spark)).collect()}
    assert maxes == {"AVIATION": Decimal("150001.99"), "PARKS": Decimal("42640.00"), "LAW": Decimal("1000.00")}
    means = {r.dept: r.mean_pay for r in payroll.mean_pay_by_department(roster(spark)).collect()}
    salaried = (150000.50 + 150001.00 + 150001.99) / 3
    assert abs(means["AVIATION"] - (salaried + 10400.0) / 2) < 1e-6
    assert means["PARKS"] == 42640.0 and means["LAW"] == 1000.0


def test_top_earners_keep_cent_ties(spark):
    got = sorted(r.name for r in payroll.top_earners(roster(spark)).collect())
    assert got == ["B,  Y", "C,  Z", "I,  R"]


def test_basis_summary(spark):
    got = {(r.dept, r.pay_basis): (r.n_employees, r.n_paid, r.total_pay)
           for r in payroll.basis_summary(roster(spark)).collect()}
    assert got[("PARKS", "Hourly")] == (2, 1, Decimal("42640.00"))
    assert got[("AVIATION", "Salary")] == (4, 3, Decimal("450003.49"))


def test_employee_table_can_be_loaded_again(spark, tmp_path):
    # Made-up roster files; the second holds other rows than the first.
    header = ",".join(c.split()[0] for c in payroll.EMPLOYEE_COLUMNS_DDL.split(","))
    for name in ("old", "new"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "roster.csv").write_text(f"{header}\n{name},CLERK,LAW,F,Salary,,$10.00,\n")
        loaded = payroll.load_employee_table(spark, "reloaded", str(tmp_path / name), str(tmp_path / "table"), loads=2)
        assert [r.name for r in loaded.collect()] == [name]
    assert [r.name for r in spark.table("reloaded").collect()] == ["new"]
