"""Import lines priced far from what their product usually costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.sizing import DIMENSION_ROWS, broadcast_if_bounded, has_at_most
from tradelake.schemas import IMPORT_ROWS
from tradelake.sources.landings import CURRENT_LINES_CTE, RECORD_COLUMNS_SQL

GROUP = ["co_ncm", "co_ano"]
# Price classes for each doubling of the price.
_CLASSES = 64


def priced_lines(lines: DataFrame) -> DataFrame:
    """Lines with a product, a value and a weight, and their ``price`` in dollars per kilogram."""
    known = F.col("co_ncm").isNotNull() & (F.col("vl_fob") > 0) & (F.col("kg_liquido") > 0)
    return lines.where(known).withColumn("price", F.col("vl_fob") / F.col("kg_liquido"))


def median_prices(priced: DataFrame, small: bool | None = None) -> DataFrame:
    """The exact median price of each product and year, every line counted.

    Lines are first counted by price class, which finds the one or two classes
    that hold the middle lines. Only those classes' prices are then put in
    order, so a product with a large part of all lines is not sorted by one
    task. ``small`` says whether two rows for each product and year may be
    broadcast.
    """
    classed = priced.select(*GROUP, "price", F.floor(F.log2("price") * _CLASSES).cast("int").alias("_class"))
    by_class = Window.partitionBy(*GROUP).orderBy("_class")
    total = F.sum("_n").over(Window.partitionBy(*GROUP))
    middle = (
        classed.groupBy(*GROUP, "_class").agg(F.count(F.lit(1)).alias("_n"))
        .select(
            *GROUP, "_class", "_n",
            (F.sum("_n").over(by_class) - F.col("_n")).alias("_before"),
            F.floor((total + 1) / 2).alias("_low"),
            (F.floor(total / 2) + 1).alias("_high"),
        )
        .where((F.col("_before") < F.col("_high")) & (F.col("_low") <= F.col("_before") + F.col("_n")))
        .drop("_n")
    )
    in_class = Window.partitionBy(*GROUP, "_class").orderBy("price")
    ordered = (
        classed.join(broadcast_if_bounded(middle, 2 * DIMENSION_ROWS, small), [*GROUP, "_class"])
        .groupBy(*GROUP, "_class", "_before", "_low", "_high", "price")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_last", F.col("_before") + F.sum("_n").over(in_class))
    )
    at = lambda rank: F.max(F.when(F.col(rank).between(F.col("_last") - F.col("_n") + 1, F.col("_last")), F.col("price")))
    return ordered.groupBy(*GROUP).agg(((at("_low") + at("_high")) / 2).alias("median_price"))


def price_outlier_lines(lines: DataFrame, factor: float = 50) -> DataFrame:
    """Lines at least ``factor`` times dearer or cheaper than their product's median price of the year.

    Repeated lines are listed, and counted in the median, each time.
    """
    priced = priced_lines(lines)
    small = has_at_most(priced.select(*GROUP).distinct(), DIMENSION_ROWS)
    medians = broadcast_if_bounded(median_prices(priced, small), DIMENSION_ROWS, small)
    far = (F.col("price") >= factor * F.col("median_price")) | (F.col("price") <= F.col("median_price") / factor)
    return priced.join(medians, GROUP).where(far).select(*IMPORT_ROWS.fieldNames(), "price", "median_price")


PRICE_OUTLIER_LINES_SQL = f"""
WITH {CURRENT_LINES_CTE},
priced AS (
    SELECT *, vl_fob / kg_liquido AS price FROM current_lines
    WHERE vl_fob > 0 AND kg_liquido > 0 AND co_ncm IS NOT NULL
),
compared AS (SELECT *, median(price) OVER (PARTITION BY co_ncm, co_ano) AS median_price FROM priced)
SELECT {RECORD_COLUMNS_SQL}, source_file, landing_id, price, median_price FROM compared
WHERE price >= 50 * median_price OR price <= median_price / 50
"""
