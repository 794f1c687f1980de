from pyspark.sql import functions as F

from reclift.plans import catalog, splits


def test_ingest_jobs(spark, odd_dir, tmp_path):
    counts = splits.run_ingest_ratings(spark, f"{odd_dir}/ratings.parquet", str(tmp_path / "r"))
    written = spark.read.parquet(str(tmp_path / "r/current"))
    assert counts["n_kept"] == written.count()
    assert counts["n_invalid"] == spark.read.parquet(str(tmp_path / "r/quarantine")).count()
    assert counts["n_read"] == spark.read.parquet(f"{odd_dir}/ratings.parquet").count()
    failing = catalog.run_catalog_ingest(spark, odd_dir, str(tmp_path / "c"))
    assert failing.count() == catalog.genome_check_failures(spark, odd_dir).count()
    movies = spark.read.parquet(str(tmp_path / "c/movies"))
    assert movies.where(F.col("genre_list").isNull()).count() == 0
