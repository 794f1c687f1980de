import contextlib
import io

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reclift.operators.ordering import ordered_positions
from reclift.plans import catalog, factor_models, splits
from reclift.plans.common import current


def _final_plan(df) -> str:
    df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    text = buf.getvalue()
    return text.split("+- == Initial Plan ==")[0]


def test_positions_do_not_depend_on_exchange_reuse(spark, sf001):
    ratings = current(spark, sf001)
    order = [F.col("ts").desc(), F.col("movie_id").asc()]
    window = Window.partitionBy("user_id")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = ordered_positions(ratings, ["user_id"], order)
        wanted = ratings.select("user_id", "movie_id",
                                (F.row_number().over(window.orderBy(*order)) - 1).alias("want"),
                                F.count("*").over(window).alias("size"))
        wrong = found.join(wanted, ["user_id", "movie_id"]).where("pos <> want or group_total <> size")
        assert wrong.count() == 0
        assert "SinglePartition" not in _final_plan(found)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


@pytest.mark.parametrize("query", [splits.temporal_split,
                                   factor_models.ranking_metrics_at_k, catalog.ingest_tags,
                                   ])
def test_no_row_at_a_time_python(spark, sf001, query):
    plan = _final_plan(query(spark, sf001))
    assert "BatchEvalPython" not in plan


def test_current_ratings_hash_aggregate(spark, sf001):
    plan = _final_plan(current(spark, sf001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    from reclift.plans import profile
    plan = _final_plan(profile.title_value_counts(spark, sf001))
    assert "ReadSchema: struct<title:string>" in plan
    plan = _final_plan(profile.movies_missing_tmdb(spark, sf001))
    assert "PushedFilters: [IsNull(tmdb_id)]" in plan
