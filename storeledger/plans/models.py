"""Learned jobs: refund risk of order lines and next week's demand.

Both are fitted with DataFrame aggregations only (counts and sums per key,
joined back), so training scales like any report; the only values that reach
the driver are a handful of validation scores.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions import exact_sum, week_start
from storeledger.plans.ledger import Ledger
from storeledger.session import ensure_checkpoint_dir

# Last report day used for training; later days are scored.
TRAIN_END = date(2025, 8, 31)

# Days at the end of the training period held out to choose the prior strength.
VALIDATION_DAYS = 14

# Candidate prior strengths (pseudo-lines pulling a key toward its store's
# rate); None means "the store's rate only".
PRIOR_STRENGTHS = [None, 400.0, 100.0, 25.0, 5.0]

KEY = ["store", "product_id", "option"]

# Weeks averaged by the demand forecast.
FORECAST_WEEKS = 4


def _rates(train: DataFrame):
    """Refund counts per store, per (store, product, option) and overall."""
    y = F.col("is_refund").cast("double")
    overall = train.agg(F.avg(y).alias("p_all"))
    stores = train.groupBy("store").agg(F.avg(y).alias("p_store"))
    keys = train.groupBy(*KEY).agg(F.count("*").alias("n"), F.sum(y).alias("refunds"))
    return overall, stores, keys


def _predict(lines: DataFrame, overall, stores, keys, strength) -> DataFrame:
    """Refund probability per line: the key's refund rate shrunk toward its
    store's rate (the overall rate for stores never seen)."""
    df = (
        lines.join(F.broadcast(overall), how="cross")
        .join(stores, "store", "left")
        .join(keys, KEY, "left")
    )
    prior = F.coalesce(F.col("p_store"), F.col("p_all"))
    if strength is None:
        p = prior
    else:
        n = F.coalesce(F.col("n"), F.lit(0))
        refunds = F.coalesce(F.col("refunds"), F.lit(0.0))
        p = (refunds + F.lit(strength) * prior) / (n + F.lit(strength))
    return df.withColumn("p_refund", p)


def fit_refund_model(train: DataFrame, validation_days: int = VALIDATION_DAYS) -> dict:
    """Fit the refund model on lines with ``store, report_date, product_id,
    option, is_refund``; the prior strength is the candidate with the lowest
    Brier score on the last ``validation_days`` of the training period."""
    last = train.agg(F.max("report_date")).first()[0]
    split = last - timedelta(days=validation_days) if last else None
    fit = train.where(F.col("report_date") <= F.lit(split)) if split else train
    held = train.where(F.col("report_date") > F.lit(split)) if split else train.limit(0)
    overall, stores, keys = _rates(fit)
    scores = []
    for i, strength in enumerate(PRIOR_STRENGTHS):
        scored = _predict(held, overall, stores, keys, strength)
        err = (F.col("p_refund") - F.col("is_refund").cast("double")) ** 2
        scores.append(scored.agg(F.avg(err).alias("brier")).first()["brier"])
    best = min(
        range(len(PRIOR_STRENGTHS)),
        key=lambda i: (float("inf") if scores[i] is None else scores[i], i),
    )
    overall, stores, keys = _rates(train)
    return {"strength": PRIOR_STRENGTHS[best], "overall": overall, "stores": stores, "keys": keys,
            "validation_brier": dict(zip(map(str, PRIOR_STRENGTHS), scores))}


def save_refund_model(model: dict, path: str) -> None:
    """Store a fitted refund model (three small tables and its strength)."""
    model["overall"].withColumn(
        "strength", F.lit(model["strength"]).cast("double")
    ).write.mode("overwrite").parquet(f"{path}/overall")
    model["stores"].write.mode("overwrite").parquet(f"{path}/stores")
    model["keys"].write.mode("overwrite").parquet(f"{path}/keys")


def load_refund_model(spark: SparkSession, path: str) -> dict:
    """Load a refund model written by :func:`save_refund_model`."""
    overall = spark.read.parquet(f"{path}/overall")
    strength = overall.first()["strength"]
    return {"strength": strength, "overall": overall.select("p_all"),
            "stores": spark.read.parquet(f"{path}/stores"), "keys": spark.read.parquet(f"{path}/keys")}


def score_refund_risk(model: dict, lines: DataFrame) -> DataFrame:
    """Refund probability per (store, report_date, product_id, option) of new lines."""
    scored = _predict(lines, model["overall"], model["stores"], model["keys"], model["strength"])
    return scored.groupBy("store", "report_date", "product_id", "option").agg(
        F.count("*").alias("lines"), F.first("p_refund").alias("p_refund")
    )


def refund_risk_model(ledger: Ledger, model_dir: str | None = None, train_end: date = TRAIN_END) -> DataFrame:
    """Train on lines up to ``train_end``, keep the model, score later lines.

    Features are the store, product and option of a line (never its status).
    """
    lines = ledger.current_lines.select("store", "report_date", "product_id", "option", "is_refund")
    train = lines.where(F.col("report_date") <= F.lit(train_end))
    model = fit_refund_model(train)
    if model_dir is None:
        model_dir = f"{ensure_checkpoint_dir(ledger.spark).rstrip('/')}/refund-model-{uuid.uuid4().hex}"
    save_refund_model(model, model_dir)
    model = load_refund_model(ledger.spark, model_dir)
    return score_refund_risk(model, lines.where(F.col("report_date") > F.lit(train_end)))


def demand_forecast(ledger: Ledger, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Next week's units per store and product: the mean weekly units of the
    last ``weeks`` complete weeks (weeks without sales count as 0).

    ``forecast_week`` is the Monday after the last week in the reports. That
    week counts only if the reports reach its Sunday. Every product that a store
    ever sold has a row.
    """
    weekly = (
        ledger.store_report.withColumn("week_start", week_start("report_date"))
        .groupBy("store", "product_id", "week_start")
        .agg(exact_sum("quantity").alias("units"), F.max("report_date").alias("last_day"))
    )
    last = weekly.agg(F.max("last_day").alias("last_day")).select(
        F.date_add(week_start("last_day"), 7).alias("forecast_week"),
        week_start(F.date_add("last_day", 1)).alias("end"),
    )
    counts = (F.col("week_start") < F.col("end")) & (F.col("week_start") >= F.date_sub("end", 7 * weeks))
    return weekly.drop("last_day").join(F.broadcast(last), how="cross").groupBy(
        "store", "product_id", "forecast_week"
    ).agg(
        (F.sum(F.when(counts, F.col("units")).otherwise(0.0)) / F.lit(float(weeks))).alias("forecast_units"),
        F.count_if(counts).alias("weeks_with_sales"),
    )


def refund_risk_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund probability of later store-days' lines, learned from earlier ones."""
    return refund_risk_model(Ledger(spark, tables_dir))


def demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's units per store and product."""
    return demand_forecast(Ledger(spark, tables_dir))
