"""Outputs that jobs write beside the rows they return."""

import uuid

from pyspark.sql import functions as F

from eventlens.plans.profiles import late_click_split
from tests.conftest import data_root


def test_late_split_writes_counts_and_diverted_clicks(spark, tmp_path):
    out = str(tmp_path / "late")
    tiers = late_click_split(spark, data_root("sf0.001"), out=out)
    diverted = tiers.filter("tier = 'diverted'").count()
    counted = spark.read.parquet(f"{out}/counts").agg(F.sum("cnt")).first()[0]
    assert spark.read.parquet(f"{out}/diverted").count() == diverted
    assert counted == tiers.count() - diverted > 0
