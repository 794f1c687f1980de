"""Column expressions shared by the jobs.

All of these are JVM-side expressions except :func:`normalize_tag`, which
needs Unicode normalisation that Spark SQL does not offer and so runs as an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ratings live on a half-star grid from 0.5 to 5.0; times are epoch seconds
# below 10^10, so millisecond stamps are rejected.
RATING_MIN = 0.5
RATING_MAX = 5.0
TS_LIMIT = 10_000_000_000

# Quarantine reasons, in the order the rules are checked.
QUARANTINE_REASONS = ("rating_null", "rating_range", "rating_step", "ts_null", "ts_range")


def quarantine_reason(rating: str = "rating", ts: str = "ts") -> Column:
    """The first validation rule a ratings row breaks, or NULL for a valid row."""
    r, t = F.col(rating), F.col(ts)
    return (F.when(r.isNull(), F.lit("rating_null"))
            .when((r < RATING_MIN) | (r > RATING_MAX), F.lit("rating_range"))
            .when(r * 2 != F.floor(r * 2), F.lit("rating_step"))
            .when(t.isNull(), F.lit("ts_null"))
            .when((t < 0) | (t >= TS_LIMIT), F.lit("ts_range")))


def rating_is_valid(rating: str = "rating", ts: str = "ts") -> Column:
    return quarantine_reason(rating, ts).isNull()


def version_key(rating: str = "rating", ts: str = "ts") -> Column:
    """A long that orders valid ratings by ``ts``, then by rating.

    Valid ratings are half stars, so ``rating * 2`` is an integer from 1 to 10
    and fits in four bits below ``ts``; a plain ``max`` of this key (a hash
    aggregate) picks the same row as ``max(struct(ts, rating))`` (a sort
    aggregate). Only meaningful for rows passing :func:`rating_is_valid`.
    """
    return F.col(ts) * 16 + (F.col(rating) * 2).cast("long")


def version_ts(key: Column) -> Column:
    return F.shiftright(key, 4)


def version_rating(key: Column) -> Column:
    return key.bitwiseAND(F.lit(15)).cast("double") / 2.0


def event_time(ts: str | Column = "ts") -> Column:
    """Epoch seconds read as a UTC instant."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(col)


def as_doubles(features: str | Column) -> Column:
    col = F.col(features) if isinstance(features, str) else features
    return col.cast("array<double>")


def dot(a: str | Column, b: str | Column) -> Column:
    """Inner product of two numeric arrays, summed in double precision."""
    prods = F.zip_with(as_doubles(a), as_doubles(b), lambda x, y: x * y)
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def squared_distance(a: str | Column, b: str | Column) -> Column:
    diffs = F.zip_with(as_doubles(a), as_doubles(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def hit_flags(predicted: str | Column, truth: str | Column) -> Column:
    """For each predicted item, whether it occurs in the truth array."""
    t = F.col(truth) if isinstance(truth, str) else truth
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    return F.transform(p, lambda x: F.coalesce(F.array_contains(t, x), F.lit(False)))


# A release year closes the trimmed title: "(1988)" or a range "(2004-2007)"
# with a hyphen or an en dash, whose first year counts.
_YEAR_AT_END = r"\(([0-9]{4})(?:[-–][0-9]{4})?\)$"


def release_year(title: str = "title") -> Column:
    trimmed = F.regexp_replace(F.col(title), r"(?U)^\s+|\s+$", "")
    found = F.regexp_extract(trimmed, _YEAR_AT_END, 1)
    return F.when(found != "", found.cast("int"))


NO_GENRES = "(no genres listed)"
#: The catalogue's genres.
GENRES = ("Action", "Adventure", "Animation", "Children's", "Comedy", "Crime", "Documentary", "Drama", "Fantasy",
          "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western")


def genre_list(genres: str = "genres") -> Column:
    """Pipe-separated genres as an array; parts trimmed, empty parts dropped."""
    parts = F.transform(F.split(F.col(genres), r"\|"),
                        lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", ""))
    kept = F.filter(parts, lambda p: p != "")
    return (F.when(F.col(genres).isNull(), F.lit(None).cast("array<string>"))
            .when(F.col(genres) == NO_GENRES, F.array().cast("array<string>"))
            .otherwise(kept))


@F.pandas_udf(T.StringType())
def _normalize_tag_udf(tags: pd.Series) -> pd.Series:
    # NFC, lower case, then split on any white space and join with one space,
    # which trims the ends and collapses inner runs.
    nfc = tags.str.normalize("NFC").str.lower()
    return nfc.str.split().str.join(" ")


def normalize_tag(tag: str | Column = "tag") -> Column:
    """Tag text in NFC form, lower case, trimmed, inner white space collapsed."""
    col = F.col(tag) if isinstance(tag, str) else tag
    return _normalize_tag_udf(col)
