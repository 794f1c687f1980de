"""Train / validation / test splits of the current ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reclift.operators.ordering import ordered_positions

SPLIT_COLS = ["user_id", "movie_id", "rating", "ts", "split"]
HELDOUT = ("val", "test")


def label_temporal_split(current: DataFrame, holdout_num: int = 3,
                         holdout_den: int = 10) -> DataFrame:
    """Label each current rating ``train``, ``val`` or ``test``.

    A user with ``n`` ratings holds out the newest ``floor(n * num / den)``
    (newest by ``ts``, ties by ascending movie id); the fraction is an exact
    ratio so no float rounding moves the cut. Users are ordered by id and the
    first ``floor(U / 2)`` are validation users, the rest test users; users
    holding out nothing still count in ``U``. Everything else is training.

    Positions come from :func:`ordered_positions`, which spreads even a user
    holding a third of all rows over many tasks; the validation/test border
    is one user id, found by numbering the distinct users and passed as a
    scalar subquery, so no per-user table is joined back to the rows.
    """
    # The Arrow pass carries every column it is given, so pass only these.
    rows = current.select("user_id", "movie_id", "rating", "ts")
    placed = ordered_positions(rows, ["user_id"],
                               [F.col("ts").desc(), F.col("movie_id").asc()],
                               pos_col="_pos", total_col="_n")
    held = F.col("_pos") < F.floor(F.col("_n") * holdout_num / holdout_den)
    users = ordered_positions(rows.select("user_id").distinct(), [], [F.col("user_id").asc()],
                              pos_col="_upos", total_col="_users")
    border = (users.where(F.col("_upos") == F.floor(F.col("_users") / 2))
              .select("user_id").scalar())
    in_val = F.coalesce(F.col("user_id") < border, F.lit(True))
    split = (F.when(held & in_val, F.lit("val"))
             .when(held, F.lit("test"))
             .otherwise(F.lit("train")))
    return placed.select("user_id", "movie_id", "rating", "ts", split.alias("split"))


def label_random_split(current: DataFrame, test_weight: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded random train/test labels, one independent draw per (user, movie).

    The draw is a 64-bit hash of seed, user and movie mapped to [0, 1), so a
    row's label never depends on partitioning, order or the other rows.
    """
    h = F.xxhash64(F.lit(seed).cast("long"), F.col("user_id"), F.col("movie_id"))
    u = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    split = F.when(u < test_weight, F.lit("test")).otherwise(F.lit("train"))
    return current.select("user_id", "movie_id", "rating", "ts", split.alias("split"))


def split_sizes(labelled: DataFrame) -> DataFrame:
    """Rows and distinct users per split."""
    return (labelled.groupBy("split")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("user_id").alias("n_users")))


def heldout_pairs(labelled: DataFrame) -> DataFrame:
    """Held-out ``(split, user_id, movie_id)`` rows: the long form of truth sets."""
    return labelled.where(F.col("split").isin(*HELDOUT)).select("split", "user_id", "movie_id")


def truth_sets(labelled: DataFrame) -> DataFrame:
    """Each held-out user's sorted set of held-out movies, whatever the rating."""
    return (heldout_pairs(labelled)
            .groupBy("split", "user_id")
            .agg(F.array_sort(F.collect_set("movie_id")).alias("truth"))
            .withColumn("n_truth", F.size("truth")))


def cold_start_items(labelled: DataFrame) -> DataFrame:
    """Movies with held-out rows in a split but no training row at all.

    Counted per (movie, split) first - a partial aggregate, so a movie with a
    tenth of all rows costs no more than any other - then filtered with a
    window over at most three rows per movie.
    """
    per = (labelled.groupBy("movie_id", "split")
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.count_distinct("user_id").alias("n_users")))
    has_train = F.max((F.col("split") == "train").cast("int")).over(Window.partitionBy("movie_id"))
    return (per.withColumn("_has_train", has_train)
            .where((F.col("_has_train") == 0) & F.col("split").isin(*HELDOUT))
            .select("split", "movie_id", "n_rows", "n_users"))
