"""Recommendation and evaluation jobs over saved latent factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclift.functions.columns import dot
from reclift.operators import metrics as M
from reclift.operators.als import saved_factors
from reclift.operators.split import heldout_pairs
from reclift.operators.vectors import top_k_by_score
from reclift.plans.baseline import baseline_per_user
from reclift.plans.common import TEMPORAL_SPLIT_CTE, labelled
from reclift.session import fresh_dir, stored
from reclift.sources.sinks import write_csv_rows
from reclift.sources.tables import read_csv_typed, read_table

RANKING_KS = [1, 5, 15, 25, 100]
RECS_SCHEMA = "user_id long, rank int, movie_id long, score double"


def factor_top_k(users: DataFrame, items: DataFrame, k: int = 100,
                 exclude: DataFrame | None = None) -> DataFrame:
    """Exact top ``k`` movies by inner product: ``user_id, rank, movie_id, score``."""
    ex = exclude.select(F.col("user_id").alias("qid"), F.col("movie_id").alias("iid")) \
        if exclude is not None else None
    return top_k_by_score(users, items, k, "dot", exclude=ex).select(
        F.col("qid").alias("user_id"), "rank", F.col("iid").alias("movie_id"), "score")


def exact_inner_product_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Top ``k`` movies for every user with saved factors."""
    return factor_top_k(read_table(spark, data_dir, "user_factors"),
                        read_table(spark, data_dir, "item_factors"), k)


def recommend_unseen_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Top ``k`` movies per held-out user, leaving out movies they rated in
    training (removed before the cut)."""
    lab = labelled(spark, data_dir)
    heldout_users = heldout_pairs(lab).select("user_id").distinct()
    users = (read_table(spark, data_dir, "user_factors")
             .join(heldout_users.withColumnRenamed("user_id", "id"), "id", "left_semi"))
    seen = lab.where(F.col("split") == "train").select("user_id", "movie_id")
    seen = seen.join(heldout_users, "user_id", "left_semi")
    return factor_top_k(users, read_table(spark, data_dir, "item_factors"), k, exclude=seen)


def export_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           k: int = 100, overwrite: bool = False) -> DataFrame:
    """Write every user's top ``k`` as headed CSV rows and return them as read
    back from the files. Refuses an existing folder unless ``overwrite``."""
    path = out_dir or fresh_dir(spark, "recommendations-csv")
    write_csv_rows(exact_inner_product_top_k(spark, data_dir, k), path, overwrite=overwrite)
    return read_csv_typed(spark, path, RECS_SCHEMA)


def predictions(heldout: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Held-out rows scored by the inner product of their factors; rows whose
    user or movie has no factors drop out. Predictions are not clipped."""
    u = users.select(F.col("id").alias("user_id"), F.col("features").alias("_uf"))
    i = items.select(F.col("id").alias("movie_id"), F.col("features").alias("_if"))
    return (heldout.join(u, "user_id").join(i, "movie_id")
            .select("split", "user_id", "movie_id", "rating", dot("_uf", "_if").alias("prediction")))


def _heldout_rows(lab: DataFrame) -> DataFrame:
    return lab.where(F.col("split").isin("val", "test")).select("split", "user_id", "movie_id", "rating")


def predict_from_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(_heldout_rows(labelled(spark, data_dir)),
                       read_table(spark, data_dir, "user_factors"),
                       read_table(spark, data_dir, "item_factors"))


def _splits_frame(spark: SparkSession, splits=("val", "test")) -> DataFrame:
    return spark.createDataFrame([(s,) for s in splits], "split string")


def rmse_table(spark: SparkSession, pred: DataFrame, splits=("val", "test")) -> DataFrame:
    """``split, n_scored, rmse``; a split with nothing scored gives 0 and NULL."""
    per = M.rmse_by(pred, ["split"])
    return (_splits_frame(spark, splits).join(per, "split", "left")
            .select("split", F.coalesce("n_scored", F.lit(0)).alias("n_scored"), "rmse"))


def rmse_from_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return rmse_table(spark, predict_from_factors(spark, data_dir))


def _factor_per_user(lab: DataFrame, users: DataFrame, items: DataFrame, ks: list[int],
                     splits=("val", "test"), with_map: bool = False, k_list: int = 100) -> DataFrame:
    """Per (split, user) metrics of the exact top-``k_list`` lists; the
    population is users with factors and a truth set in the split."""
    truth = heldout_pairs(lab).where(F.col("split").isin(*splits))
    pop = M.truth_population(truth, ["split"], users.select(F.col("id").alias("user_id")))
    q_users = users.join(pop.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
    lists = factor_top_k(q_users, items, k_list)
    return M.per_user_metrics(M.hits(lists, truth, ["split"]), pop, ["split"], ks, with_map=with_map)


def _factors(spark, data_dir):
    return read_table(spark, data_dir, "user_factors"), read_table(spark, data_dir, "item_factors")


def ranking_metrics_at_k(spark: SparkSession, data_dir: str, split: str = "val") -> DataFrame:
    """Precision, MAP and NDCG at 1, 5, 15, 25 and 100 against one split's truth."""
    users, items = _factors(spark, data_dir)
    per = _factor_per_user(labelled(spark, data_dir), users, items, RANKING_KS, splits=(split,))
    split_df = spark.createDataFrame([(split,)], "split string")
    return M.mean_metrics_long(per, ["split"], RANKING_KS, split_df).drop("split")


def mean_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    users, items = _factors(spark, data_dir)
    per = _factor_per_user(labelled(spark, data_dir), users, items, [100], with_map=True)
    means = per.groupBy("split").agg(F.count(F.lit(1)).alias("n_users"), F.avg("ap").alias("map"))
    return (_splits_frame(spark).join(means, "split", "left")
            .select("split", F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"), "map"))


def evaluate_factors(spark: SparkSession, lab: DataFrame, users: DataFrame, items: DataFrame,
                     splits=("val", "test")) -> DataFrame:
    """RMSE plus precision, NDCG and MAP at 100, per held-out split."""
    rm = rmse_table(spark, predictions(_heldout_rows(lab).where(F.col("split").isin(*splits)),
                                       users, items), splits)
    per = _factor_per_user(lab, users, items, [100], splits=splits)
    means = per.groupBy("split").agg(F.count(F.lit(1)).alias("n_users"),
                                     F.avg("precision_100").alias("precision_at_100"),
                                     F.avg("ndcg_100").alias("ndcg_at_100"),
                                     F.avg("ap_100").alias("map_at_100"))
    return (rm.join(means, "split", "left")
            .select("split", "n_scored", "rmse", F.coalesce("n_users", F.lit(0)).alias("n_users"),
                    "precision_at_100", "ndcg_at_100", "map_at_100"))


def evaluate_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    users, items = _factors(spark, data_dir)
    return evaluate_factors(spark, labelled(spark, data_dir), users, items)


def evaluate_saved_model(spark: SparkSession, data_dir: str, model_dir: str,
                         splits=("val", "test")) -> DataFrame:
    """Evaluate a saved matrix-factorization model folder, as written by
    ``save_fit`` or ``ALSModel.save``, on the chosen splits."""
    users, items = saved_factors(spark, model_dir)
    return evaluate_factors(spark, labelled(spark, data_dir), users, items, splits)


def per_user_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    users, items = _factors(spark, data_dir)
    per = _factor_per_user(labelled(spark, data_dir), users, items, [100])
    return per.select("split", "user_id", "n_truth", F.col("hits_100").alias("hits_at_100"),
                      F.col("ap_100").alias("ap_at_100"), F.col("ndcg_100").alias("ndcg_at_100"))


def cohort_truth(lab: DataFrame) -> DataFrame:
    """Distinct held-out movies per user (val and test together)."""
    return heldout_pairs(lab).select("user_id", "movie_id").distinct()


def returned_list_precision(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Mean precision over returned length for the ``n`` smallest factor users."""
    users, items = _factors(spark, data_dir)
    cohort = users.orderBy("id").limit(n)
    lists = factor_top_k(cohort, items, 100)
    per = M.returned_list_precision(lists, cohort_truth(labelled(spark, data_dir)),
                                    cohort.select(F.col("id").alias("user_id")))
    return per.agg(F.count(F.lit(1)).alias("n_users"), F.avg("precision").alias("mean_precision"))


# Exact inner-product ranking over every item, ties by movie id.
_TOPK_CTE = """
scores AS (
  SELECT u.id AS user_id, i.id AS movie_id,
         list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS score
  FROM {users} u, item_factors i
),
topk AS (
  SELECT user_id, rank::INTEGER AS rank, movie_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank
    FROM scores) WHERE rank <= 100
)"""

EXACT_INNER_PRODUCT_TOP_K_SQL = "WITH " + _TOPK_CTE.format(users="user_factors") + \
    "\nSELECT * FROM topk"

RECOMMEND_UNSEEN_TOP_K_SQL = "WITH " + TEMPORAL_SPLIT_CTE + """,
hu AS (SELECT DISTINCT user_id FROM labelled WHERE split IN ('val', 'test')),
scores AS (
  SELECT u.id AS user_id, i.id AS movie_id,
         list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS score
  FROM user_factors u JOIN hu ON u.id = hu.user_id, item_factors i
  WHERE NOT EXISTS (SELECT 1 FROM labelled t WHERE t.split = 'train'
                    AND t.user_id = u.id AND t.movie_id = i.id)
)
SELECT user_id, rank::INTEGER AS rank, movie_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank
  FROM scores) WHERE rank <= 100"""

PREDICT_FROM_FACTORS_SQL = "WITH " + TEMPORAL_SPLIT_CTE + """
SELECT l.split, l.user_id, l.movie_id, l.rating,
       list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS prediction
FROM labelled l JOIN user_factors u ON u.id = l.user_id JOIN item_factors i ON i.id = l.movie_id
WHERE l.split IN ('val', 'test')"""

RMSE_FROM_FACTORS_SQL = "WITH " + TEMPORAL_SPLIT_CTE + """,
pred AS (
  SELECT l.split, l.rating - list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS err
  FROM labelled l JOIN user_factors u ON u.id = l.user_id JOIN item_factors i ON i.id = l.movie_id
  WHERE l.split IN ('val', 'test'))
SELECT s.split, count(p.err) AS n_scored, sqrt(avg(p.err * p.err)) AS rmse
FROM (VALUES ('val'), ('test')) s(split) LEFT JOIN pred p USING (split) GROUP BY s.split"""

# Per (split, user) hits of the exact top-100 list for users with factors and truth.
_FACTOR_USER_CTE = TEMPORAL_SPLIT_CTE + "," + _TOPK_CTE.format(users="user_factors") + """,
truth AS (SELECT split, user_id, movie_id FROM labelled WHERE split IN ('val', 'test')),
sizes AS (SELECT split, user_id, count(*) AS n FROM truth
          WHERE user_id IN (SELECT id FROM user_factors) GROUP BY split, user_id),
hit AS (
  SELECT t.split, t.user_id, p.rank,
         row_number() OVER (PARTITION BY t.split, t.user_id ORDER BY p.rank) AS j
  FROM truth t JOIN topk p ON p.user_id = t.user_id AND p.movie_id = t.movie_id),
per AS (
  SELECT s.split, s.user_id, s.n, k.k,
         coalesce(sum(CASE WHEN h.rank <= k.k THEN 1 ELSE 0 END), 0) AS hits,
         coalesce(sum(CASE WHEN h.rank <= k.k THEN h.j / h.rank END), 0) / least(s.n, k.k) AS ap,
         coalesce(sum(CASE WHEN h.rank <= k.k THEN 1 / log2(h.rank + 1) END), 0)
           / (SELECT sum(1 / log2(i + 1)) FROM range(1, least(s.n, k.k) + 1) r(i)) AS ndcg,
         coalesce(sum(h.j / h.rank), 0) / s.n AS ap_all
  FROM sizes s CROSS JOIN (VALUES (1), (5), (15), (25), (100)) k(k)
  LEFT JOIN hit h ON h.split = s.split AND h.user_id = s.user_id
  GROUP BY s.split, s.user_id, s.n, k.k)"""

RANKING_METRICS_AT_K_SQL = "WITH " + _FACTOR_USER_CTE + """
SELECT k::INTEGER AS k, count(*) AS n_users, avg(hits / k) AS precision_at_k, avg(ap) AS map_at_k,
       avg(ndcg) AS ndcg_at_k
FROM per WHERE split = 'val' GROUP BY k"""

MEAN_AVERAGE_PRECISION_SQL = "WITH " + _FACTOR_USER_CTE + """
SELECT split, count(*) AS n_users, avg(ap_all) AS map FROM per WHERE k = 100 GROUP BY split"""

PER_USER_RANKING_METRICS_SQL = "WITH " + _FACTOR_USER_CTE + """
SELECT split, user_id, n::INTEGER AS n_truth, hits::INTEGER AS hits_at_100, ap AS ap_at_100,
       ndcg AS ndcg_at_100
FROM per WHERE k = 100"""

EVALUATE_FACTOR_MODEL_SQL = "WITH " + _FACTOR_USER_CTE + """,
pred AS (
  SELECT l.split, l.rating - list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS err
  FROM labelled l JOIN user_factors u ON u.id = l.user_id JOIN item_factors i ON i.id = l.movie_id
  WHERE l.split IN ('val', 'test')),
rm AS (SELECT s.split, count(p.err) AS n_scored, sqrt(avg(p.err * p.err)) AS rmse
       FROM (VALUES ('val'), ('test')) s(split) LEFT JOIN pred p USING (split) GROUP BY s.split),
mm AS (SELECT split, count(*) AS n_users, avg(hits / 100) AS p, avg(ndcg) AS nd, avg(ap) AS m
       FROM per WHERE k = 100 GROUP BY split)
SELECT rm.split, rm.n_scored, rm.rmse, coalesce(mm.n_users, 0) AS n_users,
       mm.p AS precision_at_100, mm.nd AS ndcg_at_100, mm.m AS map_at_100
FROM rm LEFT JOIN mm USING (split)"""

RETURNED_LIST_PRECISION_SQL = "WITH " + TEMPORAL_SPLIT_CTE + "," + _TOPK_CTE.format(
    users="(SELECT * FROM user_factors ORDER BY id LIMIT 100)") + """,
truth AS (SELECT DISTINCT user_id, movie_id FROM labelled WHERE split IN ('val', 'test')),
per AS (
  SELECT c.id AS user_id,
         coalesce((SELECT count(*) FROM topk p JOIN truth t USING (user_id, movie_id)
                   WHERE p.user_id = c.id), 0) AS hits,
         (SELECT count(*) FROM topk p WHERE p.user_id = c.id) AS len
  FROM (SELECT id FROM user_factors ORDER BY id LIMIT 100) c)
SELECT count(*) AS n_users, avg(CASE WHEN len > 0 THEN hits / len ELSE 0 END) AS mean_precision FROM per"""


def worst_served_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per held-out user: training activity, truth size, and AP@100 of both the
    shared popular list and the saved-factor top-100 (NULL without factors),
    with their difference - sorted to show the users either method fails."""
    lab = labelled(spark, data_dir)
    base = baseline_per_user(lab, [100]).select("split", "user_id", "n_truth",
                                                 F.col("ap_100").alias("baseline_ap_at_100"))
    users, items = read_table(spark, data_dir, "user_factors"), read_table(spark, data_dir, "item_factors")
    model = _factor_per_user(lab, users, items, [100]).select(
        "split", "user_id", F.col("ap_100").alias("factor_ap_at_100"))
    activity = (lab.where(F.col("split") == "train").groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n_train")))
    return (base.join(model, ["split", "user_id"], "left").join(activity, "user_id", "left")
            .select("split", "user_id", F.coalesce("n_train", F.lit(0)).alias("n_train"), "n_truth",
                    "baseline_ap_at_100", "factor_ap_at_100",
                    (F.col("factor_ap_at_100") - F.col("baseline_ap_at_100")).alias("factor_minus_baseline")))


def movie_error_profile(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Per movie: how often the saved factors recommend it, how often held-out users
    watched it, how often both meet, and how far its predicted ratings are off."""
    lab, (users, items) = labelled(spark, data_dir), _factors(spark, data_dir)
    known = users.select(F.col("id").alias("user_id"))
    truth = stored(heldout_pairs(lab).select("user_id", "movie_id").distinct().join(known, "user_id", "left_semi"), "truth")
    judged = users.join(truth.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
    listed = factor_top_k(judged, items, k).select("user_id", "movie_id", F.lit(1).alias("listed"))
    # one row per user and movie on either side, then one small row per movie
    per_movie = (listed.join(truth.withColumn("wanted", F.lit(1)), ["user_id", "movie_id"], "full").groupBy("movie_id")
                 .agg(F.count("listed").alias("n_listed"), F.count("wanted").alias("n_truth"),
                      F.count(F.col("listed") + F.col("wanted")).alias("n_hits")))
    error = F.col("prediction") - F.col("rating")
    scored = predict_from_factors(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg(error).alias("mean_error"), F.sqrt(F.avg(error * error)).alias("rmse"))
    trained = lab.where("split = 'train'").groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_train"))
    movies = items.select(F.col("id").alias("movie_id")).union(truth.select("movie_id")).distinct()
    for table in (read_table(spark, data_dir, "movies").select("movie_id", "title"), trained, per_movie, scored):
        movies = movies.join(table, "movie_id", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_train", "n_listed", "n_truth", "n_hits", "n_scored")]
    return movies.select("movie_id", "title", *counts, "mean_error", "rmse")


MOVIE_ERROR_PROFILE_SQL = "WITH " + TEMPORAL_SPLIT_CTE + "," + _TOPK_CTE.format(users="user_factors") + """,
truth AS (SELECT DISTINCT user_id, movie_id FROM labelled
          WHERE split <> 'train' AND user_id IN (SELECT id FROM user_factors)),
lists AS (SELECT user_id, movie_id FROM topk WHERE user_id IN (SELECT user_id FROM truth)),
pred AS (
  SELECT l.movie_id, list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) - l.rating AS error
  FROM labelled l JOIN user_factors u ON u.id = l.user_id JOIN item_factors i ON i.id = l.movie_id
  WHERE l.split <> 'train'),
wanted AS (SELECT id AS movie_id FROM item_factors UNION SELECT movie_id FROM truth)
SELECT w.movie_id, m.title,
       (SELECT count(*) FROM labelled l WHERE l.split = 'train' AND l.movie_id = w.movie_id) AS n_train,
       (SELECT count(*) FROM lists l WHERE l.movie_id = w.movie_id) AS n_listed,
       (SELECT count(*) FROM truth t WHERE t.movie_id = w.movie_id) AS n_truth,
       (SELECT count(*) FROM truth t JOIN lists l USING (user_id, movie_id) WHERE t.movie_id = w.movie_id) AS n_hits,
       (SELECT count(*) FROM pred p WHERE p.movie_id = w.movie_id) AS n_scored,
       (SELECT avg(error) FROM pred p WHERE p.movie_id = w.movie_id) AS mean_error,
       (SELECT sqrt(avg(error * error)) FROM pred p WHERE p.movie_id = w.movie_id) AS rmse
FROM wanted w LEFT JOIN movies m USING (movie_id)"""
