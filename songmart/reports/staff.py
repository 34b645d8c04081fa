"""Sales rolled up along the employee hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from songmart.functions.money import zero_if_null
from songmart.operators.graphs import subtree_totals
from songmart.operators.joins import lookup_join
from songmart.plans.sales import sales_totals
from songmart.sources.shop import Shop
from songmart.storage.scratch import Scratch


def manager_team_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, sale count and revenue of each employee's team.

    A team consists of the employee and all direct and indirect reports. Employees in a reporting
    cycle share the same team.
    """
    shop = Shop.open(spark, data_dir)
    managers = shop.unique("employees").select(
        col("employee_id").alias("reports_to"), col("employee_id").alias("parent")
    )
    employee_nodes = (
        lookup_join(
            shop.unique("employees", "reports_to"), managers, "reports_to", "left"
        )
        .join(sales_totals(shop, "employee_id"), "employee_id", "left")
        .select(
            col("employee_id").alias("node"),
            "parent",
            lit(1).cast("long").alias("team_size"),
            coalesce("sale_count", lit(0)).alias("team_sales"),
            zero_if_null("revenue").alias("team_revenue"),
        )
    )
    team_totals = subtree_totals(
        employee_nodes, ["team_size", "team_sales", "team_revenue"], Scratch(spark)
    )
    return team_totals.withColumnRenamed("node", "employee_id")
