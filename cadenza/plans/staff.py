"""Staff analyses over the reporting hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions import money, round_div
from cadenza.operators.hierarchy import ancestor_pairs
from cadenza.sources.staging import unique_invoices


def manager_team_sales(employee: DataFrame, shopper: DataFrame, invoice: DataFrame) -> DataFrame:
    """Per employee: the size of its team (itself and everyone below it, at any depth) and the USD
    sales of customers supported by any team member. Sales are summed per representative first,
    then rolled up over (member, manager) pairs."""
    ids = employee.select(F.col("employeeid").alias("employee_id"))
    pairs = ancestor_pairs(employee, "employeeid", "reportsto").select(F.col("id").alias("member"), F.col("anc").alias("employee_id"))
    teams = pairs.unionByName(ids.select(F.col("employee_id").alias("member"), "employee_id")).distinct()
    spend = (
        unique_invoices(invoice).where(F.col("customerid").isNotNull())
        .groupBy(F.col("customerid").alias("customer_id")).agg(F.sum("total").alias("_s"))
    )
    per_rep = (
        shopper.select(F.col("customerid").alias("customer_id"), F.col("supportrepid").alias("member"))
        .where(F.col("member").isNotNull())
        .join(spend, "customer_id")
        .groupBy("member").agg(F.sum("_s").alias("_s"))
    )
    rolled = teams.join(per_rep, "member", "left").groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("team_size"), F.sum("_s").alias("_s")
    )
    return ids.join(rolled, "employee_id", "left").select(
        "employee_id", F.col("team_size").cast("long"), money(F.coalesce(F.col("_s"), F.lit(0))).alias("team_sales_usd")
    ).orderBy("employee_id")


def department_budget_return(department_budget: DataFrame, employee: DataFrame, shopper: DataFrame, invoice: DataFrame) -> DataFrame:
    """Each department's budget beside the USD sales of the customers its employees support.

    Sales are summed per customer, then per representative, before they meet the departments.
    Departments without employees or sales have 0; the ratio is null for a budget of 0.
    """
    spend = unique_invoices(invoice).groupBy("customerid").agg(F.sum("total").alias("_s"))
    per_rep = shopper.select("customerid", "supportrepid").join(spend, "customerid").groupBy("supportrepid").agg(F.sum("_s").alias("_s"))
    staff = employee.select("employeeid", F.col("departmentid").alias("department_id"))
    per_department = staff.join(per_rep, staff["employeeid"] == per_rep["supportrepid"], "left").groupBy("department_id").agg(
        F.count(F.lit(1)).alias("employees"), F.sum("_s").alias("_s")
    )
    sales = money(F.coalesce(F.col("_s"), F.lit(0)))
    return department_budget.join(per_department, "department_id", "left").select(
        "department_id", "department_name", "budget", F.coalesce("employees", F.lit(0)).cast("long").alias("employees"),
        sales.alias("sales_usd"), money(round_div(sales, F.col("budget"))).alias("sales_per_budget"),
    )
