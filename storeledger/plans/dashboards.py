"""Jobs that help a seller decide: a cube of key figures for the dashboard, what reward
campaigns brought, and prices for options that the catalog does not know."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from storeledger.functions import exact_sum, month_start, strip_unicode, week_start
from storeledger.operators.orders import conform_order_lines
from storeledger.operators.rules import REWARD_FILE, rule_segments
from storeledger.plans.ledger import Ledger
from storeledger.plans.publish import SKETCH_SIZE
from storeledger.session import ensure_checkpoint_dir
from storeledger.sources.sinks import overwrite_table, read_table_as, table_exists

FIGURES = ["units", "refund_units", "revenue", "net_revenue", "promotion", "net_profit"]
BASE_DAYS = 7


# ---- dashboard cube ----------------------------------------------------

def store_day_figures(ledger: Ledger, path: str) -> DataFrame:
    """Store what the cube needs of each of the ledger's store-days, and return it with that of earlier calls.

    Each product of a store-day has one row with its figures and a sketch of its orders, which
    merges with those of other days, stores and products. Later days are added, and
    corrected ones replaced, without reading the order lines of any other day: each call
    writes a folder of its own, and of a store-day only the rows written last count. So the
    number of files follows the size of the rows, not the number of store-days.
    """
    keys = ["report_date", "store", "product_id"]
    report = ledger.store_report.withColumnsRenamed({"quantity": "units", "refund_quantity": "refund_units"})
    report = report.withColumn("promotion", F.col("reward") + F.col("seed_cost"))
    figures = report.groupBy(*keys).agg(*[exact_sum(c).alias(c) for c in FIGURES])
    lines = conform_order_lines(ledger.table("order_lines"), ledger.current_files, extra=["order_no"])
    # An order number counts once for each store that uses it.
    order = F.concat("store", F.lit("\0"), "order_no")
    sketches = lines.where(strip_unicode("order_no") != "").groupBy(*keys).agg(F.hll_sketch_agg(order, F.lit(SKETCH_SIZE)).alias("orders"))
    rows = figures.join(sketches, keys, "full")
    schema = StructType([*rows.schema.fields, StructField("written", LongType())])
    last = read_table_as(ledger.spark, path, schema).agg(F.max("written")).first()[0] if table_exists(ledger.spark, path) else None
    overwrite_table(rows, f"{path}/written={(last or 0) + 1}")
    stored = read_table_as(ledger.spark, path, schema)
    if last is None:
        return stored.drop("written")
    latest = stored.groupBy("report_date", "store").agg(F.max("written").alias("written"))
    return stored.join(latest, ["report_date", "store", "written"], "left_semi").drop("written")


def dashboard_cube(days: DataFrame) -> DataFrame:
    """Key figures by day, week and month for every store, product, both and neither.

    ``days`` comes from :func:`store_day_figures` and has one row for each store-day and
    product, which is that day's row of the cube. ``store`` or ``product_id`` is null
    where all count together. Totals over stores and products are taken once, by day;
    weeks and months add up those rows.
    """
    groups = ["store", "product_id"]
    # The union of no sketch at all has another size than ours, so it may not go on to the next sum.
    orders = F.when(F.count("orders") > 0, F.hll_union_agg("orders")).alias("orders")
    totals = [*[exact_sum(c).alias(c) for c in FIGURES], orders]
    sets = [[F.col("report_date"), *map(F.col, kept)] for kept in (groups[:1], groups[1:], [])]
    daily = days.groupingSets(sets, "report_date", *groups).agg(*totals)
    starts = {"day": F.col("report_date"), "week": week_start("report_date"), "month": month_start("report_date")}
    starts = {view: F.struct(F.lit(view).alias("view"), start.alias("period_start")) for view, start in starts.items()}

    def by_period(rows: DataFrame, *views: str) -> DataFrame:
        return rows.withColumn("period", F.explode(F.array(*[starts[v] for v in views]))).select("period.*", *groups, *FIGURES, "orders")

    keys = ["view", "period_start", *groups]
    approx_orders = F.coalesce(F.hll_sketch_estimate("orders"), F.lit(0)).cast("double").alias("approx_orders")
    added = by_period(daily, "day", "week", "month").union(by_period(days, "week", "month")).groupBy(*keys).agg(*totals)
    cube = by_period(days, "day").select(*keys, *FIGURES, "orders").union(added)
    # Lines without a product name are in no report row, but their orders count in the totals.
    cube = cube.where("units IS NOT NULL").select(*keys, *FIGURES, approx_orders)
    order = Window.partitionBy("view", *groups).orderBy("period_start")
    before = F.when(F.col("view") == "month", F.add_months("period_start", -1)).otherwise(F.date_sub("period_start", F.when(F.col("view") == "week", 7).otherwise(1)))
    previous = F.when(F.lag("period_start").over(order) == before, F.lag("net_profit").over(order))
    return cube.select(*keys, *FIGURES, previous.alias("prev_net_profit"), "approx_orders")


# ---- reward campaigns --------------------------------------------------

def campaigns(rules: DataFrame, first, last) -> DataFrame:
    """Runs of consecutive days between two dates on which a product's reward is above 0.

    ``free_days`` counts the days from ``first`` to the campaign without a reward.
    """
    held = rule_segments(rules.where(F.col("rule_file") == REWARD_FILE)).where("value > 0")
    held = held.select("product_id", F.greatest("start_date", F.lit(first)).alias("start_date"), F.least("end_date", F.lit(last)).alias("end_date")).where("start_date <= end_date")
    order = Window.partitionBy("product_id").orderBy("start_date")
    goes_on = F.datediff("start_date", F.lag("end_date").over(order)) == 1
    runs = held.withColumn("fresh", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("fresh").over(order))
    runs = runs.groupBy("product_id", "run").agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
    runs = runs.withColumn("days", F.datediff("end_date", "start_date").cast("bigint") + 1)
    rewarded = F.coalesce(F.sum("days").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return runs.select("product_id", "start_date", "end_date", "days", (F.datediff("start_date", F.lit(first)) - rewarded).alias("free_days"))


def campaign_results(report: DataFrame, rules: DataFrame) -> DataFrame:
    """What each reward campaign cost, and units and profit a day during and before it.

    The days before are the last seven of the report period without a reward; a
    campaign with fewer has no such figures. Days without sales count as 0.
    """
    ensure_checkpoint_dir(report.sparkSession)
    kept = F.col("quantity") - F.col("refund_quantity")
    sums = [exact_sum(kept).alias("units"), exact_sum("net_profit").alias("profit"), F.sum("reward").alias("reward"), exact_sum("seed_cost").alias("seed_cost")]
    daily = report.groupBy("product_id", "report_date").agg(*sums).checkpoint()
    first, last = daily.agg(F.min("report_date"), F.max("report_date")).first()
    found = campaigns(rules.join(daily.select("product_id").distinct(), "product_id", "left_semi"), first, last).checkpoint()

    # Each day learns of the latest campaign that began by then: it is part of it, or the
    # n-th day without a reward. Both are plain keys, so no join compares dates.
    starts = found.select("product_id", F.col("start_date").alias("report_date"), F.struct("start_date", "end_date", "days", "free_days").alias("campaign"))
    order = Window.partitionBy("product_id").orderBy("report_date", F.col("campaign").isNull())
    days = daily.unionByName(starts, allowMissingColumns=True).withColumn("latest", F.last("campaign", ignorenulls=True).over(order)).where("campaign IS NULL")
    during = F.coalesce(F.col("report_date") <= F.col("latest.end_date"), F.lit(False))
    sold = days.where(during).groupBy("product_id", F.col("latest.start_date").alias("start_date")).agg(
        F.sum("reward").alias("reward"), *[exact_sum(c).alias(c) for c in ("seed_cost", "units", "profit")]
    )
    since = F.datediff("report_date", F.coalesce("latest.end_date", F.date_sub(F.lit(first), 1))) - 1
    free = days.where(~during).select("product_id", (F.coalesce("latest.free_days", F.lit(0)) + since).alias("free_day"), "units", "profit")
    wanted = found.where(F.col("free_days") >= BASE_DAYS).select("product_id", "start_date", F.explode(F.sequence(F.col("free_days") - BASE_DAYS, F.col("free_days") - 1)).alias("free_day"))
    base = wanted.join(free, ["product_id", "free_day"], "left").groupBy("product_id", "start_date").agg(
        *[(F.coalesce(exact_sum(c), F.lit(0.0)) / BASE_DAYS).alias(f"base_{c}_per_day") for c in ("units", "profit")]
    )
    zero = F.lit(0.0)
    return found.join(sold, ["product_id", "start_date"], "left").join(base, ["product_id", "start_date"], "left").select(
        "product_id", "start_date", "end_date", "days", F.coalesce("reward", F.lit(0).cast("bigint")).alias("reward"), F.coalesce("seed_cost", zero).alias("seed_cost"),
        *[(F.coalesce(c, zero) / F.col("days")).alias(f"{c}_per_day") for c in ("units", "profit")], "base_units_per_day", "base_profit_per_day",
    )


# ---- prices for unknown options ----------------------------------------

def price_suggestions(report: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog option that each unpriced sold option most likely means.

    ``report`` has the store report's rows with ``priced``. The option of the same
    product with the fewest single-character changes is suggested, however many they
    are. Sales without an option, and options that are in the catalog but lack a price
    or margin there, get no suggestion: the former may mean any, the latter need repair.
    """
    keys = ["product_id", "option"]
    sold = report.where("NOT priced").groupBy(*keys).agg(exact_sum(F.col("quantity") - F.col("refund_quantity")).alias("kept_units"))
    unknown = sold.where("option != ''").join(catalog.select(*keys), keys, "left_anti")
    priced = catalog.where("unit_price IS NOT NULL AND margin_rate IS NOT NULL").select("product_id", F.col("option").alias("known"), "unit_price", "margin_rate")
    candidate = F.struct(F.levenshtein("option", "known").alias("distance"), "known", "unit_price", "margin_rate")
    nearest = unknown.join(priced, "product_id").groupBy(*keys).agg(F.min(candidate).alias("best"))
    revenue = F.col("kept_units") * F.col("best.unit_price")
    return sold.join(nearest, keys, "left").select(
        *keys, "kept_units", F.col("best.known").alias("suggested_option"), "best.distance",
        revenue.alias("missed_revenue"), (revenue * F.col("best.margin_rate")).alias("missed_margin"),
    )


# ---- jobs over the raw tables ------------------------------------------

def dashboard_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key figures by day, week and month for any store and product, with totals; the daily parts stay below ``spark.checkpoint.dir``."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/dashboard-days-{uuid.uuid4().hex}"
    return dashboard_cube(store_day_figures(Ledger(spark, tables_dir), path))


def campaign_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost, units and profit of each reward campaign, next to the days before it."""
    ledger = Ledger(spark, tables_dir)
    return campaign_results(ledger.store_report, ledger.rules)


def price_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely catalog options for sold options without a price, with the revenue and margin that reports miss."""
    ledger = Ledger(spark, tables_dir)
    return price_suggestions(ledger.store_report_flagged, ledger.catalog)
