"""How a state's products develop: trailing years, surges, drivers of growth, and products that move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.ranking import MILLION, PRODUCT_RANKING_ALL_STATES_CTES, rank_by_total
from tradelake.operators.silver import SILVER_CTES
from tradelake.sources.landings import CURRENT_LINES_CTE


def trailing_year_ranking(weighted: DataFrame, state: str = "SP") -> DataFrame:
    """A state's products ranked over the twelve months up to each month.

    ``weighted`` are kept lines with their silver multiplicity. Months run
    from the twelfth to the last one with imports of any state; months
    without imports are ranked too.

    Lines are summed by month and product first, for all states at once: those
    sums serve both the range of months and the state's windows, so the lines
    are read once. Only the state's sums are repeated, once per window.
    """
    in_state = F.col("sg_uf_ncm").eqNullSafe(state)
    monthly = (
        weighted.where(F.col("co_mes").between(1, 12))
        .groupBy((F.col("co_ano") * 12 + F.col("co_mes") - 1).alias("month_number"), F.col("co_ncm").alias("ncm_code"))
        .agg(F.sum(F.when(in_state, F.col("vl_fob") * F.col("mult"))).alias("usd"))
    )
    # the whole rows are compared so that both uses need the same columns and share one aggregation
    row = F.struct("month_number", "ncm_code", "usd")
    span = monthly.agg(F.min(row)["month_number"].alias("first"), F.max(row)["month_number"].alias("last"))
    windows = F.sequence(F.greatest("month_number", F.col("first") + 11), F.least(F.col("month_number") + 11, "last"))
    reached = F.greatest("month_number", F.col("first") + 11) <= F.least(F.col("month_number") + 11, "last")
    totals = (
        monthly.join(F.broadcast(span))
        .where(F.col("usd").isNotNull() & reached)
        .select(F.explode(windows).alias("_end"), "ncm_code", "usd")
        .groupBy("_end", "ncm_code")
        .agg((F.sum("usd") / MILLION).alias("total_usd"))
    )
    return rank_by_total(totals, ["_end"], "ncm_code").select(
        F.floor(F.col("_end") / 12).cast("int").alias("year"),
        (F.col("_end") % 12 + 1).cast("int").alias("month"),
        "ncm_code",
        "total_usd",
        "position",
    )


def import_surges(ranking: DataFrame, min_share: float = 1, factor: float = 2) -> DataFrame:
    """Products whose share of a state's imports is far above all earlier years'.

    ``ranking`` holds the yearly products of every state. A product is listed
    when it has at least ``min_share`` percent of the state's year and
    ``factor`` times its greatest earlier share, 0 if it was never imported.
    The first year of a state has nothing to compare with and is left out.
    """
    in_year = Window.partitionBy("year", "state")
    before = Window.partitionBy("state", "ncm_code").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    shares = ranking.withColumn("share_pct", F.col("total_usd") / F.sum("total_usd").over(in_year) * 100)
    compared = shares.withColumn("earlier_max_pct", F.coalesce(F.max("share_pct").over(before), F.lit(0.0))).withColumn(
        "_first_year", F.min("year").over(Window.partitionBy("state"))
    )
    surging = (F.col("share_pct") >= min_share) & (F.col("share_pct") >= factor * F.col("earlier_max_pct"))
    return compared.where(surging & (F.col("year") > F.col("_first_year"))).select(
        "year", "state", "ncm_code", "position", "total_usd", "share_pct", "earlier_max_pct"
    )


def product_growth_drivers(lines: DataFrame, state: str = "SP", from_year: int = 2024, to_year: int = 2025) -> DataFrame:
    """The change of a state's imports between two years, by product, volume and price.

    Uses lines with a value and a weight. The volume effect is the change in
    weight at the old price, the price effect the change in price at the new
    weight; both are NULL for products that one of the years lacks. Values are
    in millions of dollars.
    """
    priced = lines.where(
        (F.col("sg_uf_ncm") == state) & F.col("co_ano").isin(from_year, to_year) & (F.col("vl_fob") > 0) & (F.col("kg_liquido") > 0)
    )
    old, new = F.col("co_ano") == from_year, F.col("co_ano") == to_year
    sums = priced.groupBy(F.col("co_ncm").alias("ncm_code")).agg(
        F.sum(F.when(old, F.col("vl_fob"))).alias("_v0"),
        F.sum(F.when(new, F.col("vl_fob"))).alias("_v1"),
        F.sum(F.when(old, F.col("kg_liquido"))).alias("_k0"),
        F.sum(F.when(new, F.col("kg_liquido"))).alias("_k1"),
    )
    value_from, value_to = (F.coalesce(F.col(v), F.lit(0)) / MILLION for v in ("_v0", "_v1"))
    change = (F.coalesce("_v1", F.lit(0)) - F.coalesce("_v0", F.lit(0))) / MILLION
    old_price, new_price = F.col("_v0") / F.col("_k0"), F.col("_v1") / F.col("_k1")
    # one row per product is left, so a window over all of them is small
    before = F.sum(value_from).over(Window.partitionBy())
    return sums.select(
        "ncm_code",
        value_from.alias("value_from"),
        value_to.alias("value_to"),
        change.alias("value_change"),
        ((F.col("_k1") - F.col("_k0")) * old_price / MILLION).alias("volume_effect"),
        ((new_price - old_price) * F.col("_k1") / MILLION).alias("price_effect"),
        F.when(before != 0, change / before * 100).alias("contribution_pct"),
    )


def products_moving_together(weighted: DataFrame, code: str = "30043929", state: str = "SP") -> DataFrame:
    """How closely each product's monthly imports follow those of one product in a state.

    ``weighted`` are kept lines with their silver multiplicity. The series run
    over all calendar months from the first to the last with imports of the
    state; months without the product count as 0. A series that never changes
    has no correlation.

    Absent months are never made into rows: their share of the sums follows
    from the number of months. The given product's series is one map of months.
    """
    monthly = (
        weighted.where((F.col("sg_uf_ncm") == state) & F.col("co_mes").between(1, 12))
        .groupBy((F.col("co_ano") * 12 + F.col("co_mes")).alias("month"), F.col("co_ncm").alias("ncm_code"))
        .agg(F.sum(F.col("vl_fob") * F.col("mult")).alias("usd"))
        .localCheckpoint()  # used twice; the lines are read once
    )
    of_code = F.when(F.col("ncm_code") == code, F.struct("month", F.col("usd").cast("double").alias("usd")))
    given = monthly.agg(
        (F.max("month") - F.min("month") + 1).alias("all_months"), F.map_from_entries(F.collect_list(of_code)).alias("given")
    )
    mean = lambda total: total / F.col("all_months")
    y_mean = mean(F.aggregate(F.map_values("given"), F.lit(0.0), lambda a, v: a + v))
    compared = (
        monthly.where(F.col("ncm_code").isNotNull() & (F.col("ncm_code") != code))
        .join(F.broadcast(given.withColumn("y_mean", y_mean)))
        .withColumn("x_mean", mean(F.sum("usd").over(Window.partitionBy("ncm_code"))))
    )
    x = F.col("usd") - F.col("x_mean")
    y = F.coalesce(F.try_element_at("given", "month"), F.lit(0.0)) - F.col("y_mean")
    sums = compared.groupBy("ncm_code").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("usd").alias("usd"),
        (F.sum(x * y) + F.first("x_mean") * F.sum(y)).alias("xy"),
        F.sum(x * x).alias("xx"),
        (F.min("usd") == F.max("usd")).alias("even"),
        *[F.first(c).alias(c) for c in ("x_mean", "y_mean", "all_months", "given")],
    )
    absent = lambda months: F.col("all_months") - months
    values, given_months = F.map_values("given"), F.size("given")
    xx = F.col("xx") + absent(F.col("months")) * F.col("x_mean") ** 2
    yy = F.aggregate(values, F.lit(0.0), lambda a, v: a + (v - F.col("y_mean")) ** 2) + absent(given_months) * F.col("y_mean") ** 2
    constant = (F.col("even") & (absent(F.col("months")) == 0)) | (given_months == 0) | (
        (absent(given_months) == 0) & (F.array_min(values) == F.array_max(values))
    )
    correlation = F.least(F.greatest(F.col("xy") / F.sqrt(xx) / F.sqrt(yy), F.lit(-1.0)), F.lit(1.0))
    return sums.select(
        "ncm_code", "months", (F.col("usd") / MILLION).alias("total_usd"), F.when(~constant, correlation).alias("correlation")
    )


TRAILING_YEAR_RANKING_SQL = f"""
WITH {SILVER_CTES},
dated AS (SELECT *, year * 12 + month - 1 AS number FROM silver WHERE month BETWEEN 1 AND 12),
ends AS (
    SELECT CAST(unnest(range(min(number) + 11, max(number) + 1)) AS INTEGER) AS number FROM dated
),
totals AS (
    SELECT e.number, d.ncm_code, sum(d.value_usd) / 1000000.0::DOUBLE AS total_usd
    FROM ends e JOIN dated d ON d.number BETWEEN e.number - 11 AND e.number
    WHERE d.state = 'SP' GROUP BY e.number, d.ncm_code
)
SELECT CAST(number // 12 AS INTEGER) AS year, CAST(number % 12 + 1 AS INTEGER) AS month, ncm_code, total_usd,
       CAST(row_number() OVER (PARTITION BY number ORDER BY total_usd DESC, ncm_code ASC NULLS LAST) AS INTEGER) AS position
FROM totals
"""

IMPORT_SURGES_SQL = f"""{PRODUCT_RANKING_ALL_STATES_CTES},
shares AS (
    SELECT *, total_usd / sum(total_usd) OVER (PARTITION BY year, state) * 100 AS share_pct FROM ranking
),
compared AS (
    SELECT s.*,
           coalesce((SELECT max(e.share_pct) FROM shares e
                     WHERE e.state IS NOT DISTINCT FROM s.state AND e.ncm_code IS NOT DISTINCT FROM s.ncm_code
                       AND e.year < s.year), 0) AS earlier_max_pct,
           min(year) OVER (PARTITION BY state) AS first_year
    FROM shares s
)
SELECT year, state, ncm_code, position, total_usd, share_pct, earlier_max_pct FROM compared
WHERE share_pct >= 1 AND share_pct >= 2 * earlier_max_pct AND year > first_year
"""

PRODUCT_GROWTH_DRIVERS_SQL = f"""
WITH {CURRENT_LINES_CTE},
yearly AS (
    SELECT co_ano, co_ncm, sum(vl_fob)::DOUBLE AS v, sum(kg_liquido)::DOUBLE AS k FROM current_lines
    WHERE sg_uf_ncm = 'SP' AND vl_fob > 0 AND kg_liquido > 0 AND co_ano IN (2024, 2025) GROUP BY co_ano, co_ncm
),
paired AS (
    SELECT coalesce(o.co_ncm, n.co_ncm) AS ncm_code, coalesce(o.v, 0) AS v0, coalesce(n.v, 0) AS v1, o.k AS k0, n.k AS k1
    FROM (FROM yearly WHERE co_ano = 2024) o
    FULL JOIN (FROM yearly WHERE co_ano = 2025) n ON o.co_ncm IS NOT DISTINCT FROM n.co_ncm
)
SELECT ncm_code, v0 / 1e6 AS value_from, v1 / 1e6 AS value_to, (v1 - v0) / 1e6 AS value_change,
       (k1 - k0) * (v0 / k0) / 1e6 AS volume_effect, (v1 / k1 - v0 / k0) * k1 / 1e6 AS price_effect,
       CASE WHEN sum(v0) OVER () <> 0 THEN (v1 - v0) / sum(v0) OVER () * 100 END AS contribution_pct
FROM paired
"""

PRODUCTS_MOVING_TOGETHER_SQL = f"""
WITH {SILVER_CTES},
monthly AS (
    SELECT year * 12 + month AS number, ncm_code, sum(value_usd)::DOUBLE AS usd FROM silver
    WHERE state = 'SP' AND month BETWEEN 1 AND 12 GROUP BY ALL
),
months AS (SELECT unnest(range(min(number), max(number) + 1)) AS number FROM monthly),
series AS (
    SELECT p.ncm_code, m.number, coalesce(x.usd, 0) AS x, coalesce(y.usd, 0) AS y, x.usd IS NOT NULL AS present
    FROM (SELECT DISTINCT ncm_code FROM monthly WHERE ncm_code <> '30043929') p CROSS JOIN months m
    LEFT JOIN monthly x ON x.ncm_code = p.ncm_code AND x.number = m.number
    LEFT JOIN monthly y ON y.ncm_code = '30043929' AND y.number = m.number
)
SELECT ncm_code, count(*) FILTER (WHERE present) AS months, sum(x) / 1e6 AS total_usd,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM series GROUP BY ncm_code
"""
