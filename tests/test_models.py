"""Learned jobs meet their quality laws on held-out data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from storeledger.plans import models
from storeledger.plans.ledger import Ledger


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_refund_model_beats_store_share(spark, data_root, folder):
    ledger = Ledger(spark, os.path.join(data_root, folder))
    scored = models.refund_risk_model(ledger)
    lines = ledger.current_lines.where(F.col("report_date") > F.lit(models.TRAIN_END))
    train = ledger.current_lines.where(F.col("report_date") <= F.lit(models.TRAIN_END))
    y = F.col("is_refund").cast("double")
    overall = train.agg(F.avg(y)).first()[0]
    store_share = train.groupBy("store").agg(F.avg(y).alias("share"))
    keyed = lines.join(scored, ["store", "report_date", "product_id", "option"])
    assert keyed.count() == lines.count()
    assert scored.where((F.col("p_refund") < 0) | (F.col("p_refund") > 1)).count() == 0
    model_brier = keyed.agg(F.avg((F.col("p_refund") - y) ** 2)).first()[0]
    base = lines.join(store_share, "store", "left").withColumn("share", F.coalesce("share", F.lit(overall)))
    base_brier = base.agg(F.avg((F.col("share") - y) ** 2)).first()[0]
    assert model_brier <= base_brier + 1e-12


def test_demand_forecast_beats_zero_on_held_out_week(spark, data_root):
    ledger = Ledger(spark, os.path.join(data_root, "sf0.01"))
    report = ledger.store_report
    # Hold out the last complete Monday-to-Sunday week.
    last_day = report.agg(F.max("report_date")).first()[0]
    last_week = spark.range(1).select(
        F.date_trunc("week", F.date_sub(F.lit(last_day), 6)).cast("date")
    ).first()[0]
    held = report.where(
        (F.col("report_date") >= F.lit(last_week)) & (F.col("report_date") < F.date_add(F.lit(last_week), 7))
    )
    history = Ledger(spark, os.path.join(data_root, "sf0.01"))
    history.__dict__["store_report"] = report.where(F.col("report_date") < F.lit(last_week))
    fc = models.demand_forecast(history)
    assert fc.select("forecast_week").distinct().first()[0] == last_week
    actual = held.groupBy("store", "product_id").agg(F.sum("quantity").alias("actual"))
    joined = fc.join(actual, ["store", "product_id"], "full").na.fill(0.0, ["forecast_units", "actual"])
    mae = joined.agg(F.avg(F.abs(F.col("forecast_units") - F.col("actual")))).first()[0]
    zero = joined.agg(F.avg(F.abs(F.col("actual")))).first()[0]
    assert mae < zero
