import numpy as np
import pytest

from reclift.operators import search as S
from reclift.operators.split import label_random_split
from reclift.plans import profile as PR
from reclift.plans.splits import random_holdout_split


def test_inspection_report_sections(spark, sf001):
    rep = PR.inspect_datasets(spark, sf001).toPandas()
    assert set(rep.section) == {"preview", "rows", "missing", "numeric", "text", "top_values"}
    rows = rep[rep.section == "rows"].set_index("table_name").value.astype(int)
    assert rows["ratings"] == spark.read.parquet(f"{sf001}/ratings.parquet").count()
    assert (rep[rep.section == "preview"].groupby("table_name").size() <= 5).all()
