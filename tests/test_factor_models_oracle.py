import pytest

from reclift.plans import factor_models as FM
from tests.oracle import assert_same

CASES = [
    (FM.exact_inner_product_top_k, FM.EXACT_INNER_PRODUCT_TOP_K_SQL),
    (FM.recommend_unseen_top_k, FM.RECOMMEND_UNSEEN_TOP_K_SQL),
    (FM.export_recommendations, FM.EXACT_INNER_PRODUCT_TOP_K_SQL),
    (FM.predict_from_factors, FM.PREDICT_FROM_FACTORS_SQL),
    (FM.rmse_from_factors, FM.RMSE_FROM_FACTORS_SQL),
    (FM.ranking_metrics_at_k, FM.RANKING_METRICS_AT_K_SQL),
    (FM.mean_average_precision, FM.MEAN_AVERAGE_PRECISION_SQL),
    (FM.per_user_ranking_metrics, FM.PER_USER_RANKING_METRICS_SQL),
    (FM.evaluate_factor_model, FM.EVALUATE_FACTOR_MODEL_SQL),
    (FM.returned_list_precision, FM.RETURNED_LIST_PRECISION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(query(spark, data_dir), data_dir, sql)
