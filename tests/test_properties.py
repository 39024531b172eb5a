"""Properties on random small inputs: the weighted aggregations equal plain
aggregation over the multiplied silver rows, and the stated laws hold."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tables import collect_sorted, line
from tradelake import schemas
from tradelake.operators import ranking, silver

CODES = ["30043929", "27101921", "01012100", " 30043929", "3004", None]
STATES = ["SP", "RJ", "MG", None]

lines_strategy = st.lists(
    st.builds(
        dict,
        co_ano=st.sampled_from([2019, 2020]),
        co_mes=st.integers(0, 13),
        co_ncm=st.sampled_from(CODES),
        sg_uf_ncm=st.sampled_from(STATES),
        co_pais=st.sampled_from(["249", "023", None]),
        vl_fob=st.one_of(st.none(), st.integers(-5, 3_000_000_000)),
    ),
    min_size=0,
    max_size=25,
)
dim_strategy = st.lists(
    st.tuples(st.sampled_from(CODES[:4]), st.sampled_from(["Outros", "Óleo", "outros", None])),
    min_size=0,
    max_size=6,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frames(spark, lines, dim):
    rows = [line(f"IMP_{v['co_ano']}.csv", 1, **v) for v in lines]
    lines_df = spark.createDataFrame(rows, schemas.IMPORT_ROWS)
    dim_df = spark.createDataFrame(dim, "ncm_code string, ncm_description string")
    return lines_df, dim_df


@SETTINGS
@given(lines=lines_strategy, dim=dim_strategy)
def test_weighted_ranking_equals_silver_ranking(spark, lines, dim):
    lines_df, dim_df = _frames(spark, lines, dim)
    rows = silver.silver_rows(lines_df, dim_df).withColumn("source_year", F.lit(0))
    brute = ranking.ranking_from_silver(rows, "SP", ["year"]).select(
        "year", "state", "ncm_code", "ncm_description", "total_usd", "position"
    )
    fast = ranking.product_ranking(silver.weighted_lines(lines_df, dim_df), "SP")
    assert collect_sorted(fast) == collect_sorted(brute.select(*fast.columns))
