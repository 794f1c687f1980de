"""Release checks, per-movie errors and the backtest over time; the small tables are made up."""

import numpy as np
import pytest
from reclift.plans import audit
from reclift.plans.factor_models import MOVIE_ERROR_PROFILE_SQL, movie_error_profile
from tests.oracle import assert_same


def test_audit_matches_sql_and_writes_rows(spark, odd_dir, tmp_path):
    counts = audit.audit_release(spark, odd_dir, f"{tmp_path}/failures")
    assert_same(counts, odd_dir, audit.AUDIT_RELEASE_SQL)
    written = {r.rule: r["count"] for r in spark.read.parquet(f"{tmp_path}/failures").groupBy("rule").count().collect()}
    assert written == {r.rule: r.n_failed for r in counts.collect() if r.n_failed}


@pytest.mark.parametrize("genres, good", [("(no genres listed)", True), ("Drama", True), ("Drama|War", True), ("drama", False),
                                          ("Drama|", False), ("", False), ("Drama |War", False), ("Drama|Odd", False)])
def test_genres_compare_exactly(spark, genres, good):
    df = spark.createDataFrame([(genres,)], "genres string")
    assert df.select(audit.has_only_known_genres(df.genres)).first()[0] is good


def test_movie_errors_match_sql(spark, sf0001):
    assert_same(movie_error_profile(spark, sf0001), sf0001, MOVIE_ERROR_PROFILE_SQL)
