"""Customer purchases: totals, high-value customers and the top spenders.

Totals are exact decimal sums of the non-null amounts, so a customer holding
a large share of the rows is summed in map-side partial aggregates and the
result does not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.operators.aggregates import order_by_measure, sum_by
from tallyflow.sources.sinks import read_tuples, write_tuples
from tallyflow.tables import load_table, run_dir


def customer_spend(purchases: DataFrame) -> DataFrame:
    """Total amount per customer, highest first (null totals last), ties by customer."""
    totals = sum_by(purchases, "customer_id", "amount", out="total_spend")
    return order_by_measure(totals, "total_spend", ["customer_id"])


def high_value_customers(purchases: DataFrame, above: int = 500) -> DataFrame:
    """Customers whose amounts, each cut toward zero first, sum strictly above ``above``."""
    totals = sum_by(purchases, "customer_id", "amount", out="total", truncate=True)
    return totals.where(F.col("total") > above)


def top_customers(purchases: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` biggest spenders, ranked from 1, ties by smaller customer id."""
    totals = sum_by(purchases, "customer_id", "amount", out="total_spend").where(
        F.col("total_spend").isNotNull()
    )
    top = totals.orderBy(F.col("total_spend").desc(), F.col("customer_id").asc()).limit(n)
    # At most n rows remain after the limit, so the ranking window is tiny.
    rank = F.row_number().over(Window.orderBy(F.col("total_spend").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "total_spend")


def customer_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_spend(load_table(spark, tables_dir, "purchases"))


def top_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_customers(load_table(spark, tables_dir, "purchases"))


def high_value_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the customers as ``(customer_id,total)`` text lines and read them back."""
    out = f"{run_dir(spark, 'high_value_customers')}/tuples"
    write_tuples(high_value_customers(load_table(spark, tables_dir, "purchases")), out)
    return read_tuples(spark, out, [("customer_id", "bigint"), ("total", "bigint")])


# ------------------------------------- expected results as SQL (DuckDB dialect)

CUSTOMER_TOTALS_SQL = """
SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS total_spend
FROM purchases GROUP BY customer_id ORDER BY total_spend DESC NULLS LAST, customer_id
"""

TRUNCATED_TOTALS_ABOVE_500_SQL = """
SELECT customer_id, CAST(sum(CAST(trunc(amount) AS BIGINT)) AS BIGINT) AS total
FROM purchases GROUP BY customer_id HAVING sum(CAST(trunc(amount) AS BIGINT)) > 500
"""

TEN_BIGGEST_SPENDERS_SQL = """
WITH t AS (SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS total_spend
           FROM purchases GROUP BY customer_id HAVING total_spend IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id) AS INTEGER) AS rank, customer_id, total_spend
FROM t ORDER BY total_spend DESC, customer_id LIMIT 10
"""
