"""Stored outputs: sorted files, order sketches, and the streams that wait for files and find copies."""

from __future__ import annotations

import os
import random
from datetime import date
from pyspark.sql import functions as F
from storeledger.plans.publish import SHEET_ORDER, distinct_orders, publish_sorted


def test_files_read_by_name_give_the_sorted_report(spark, tmp_path):
    rng = random.Random(4)
    texts = ["", "10", "9", "a", "B", " a", "가", "é", None]
    rows = list({(date(2025, 9, 1 + rng.randint(0, 9) // 8), *rng.choices(texts, k=4)) for _ in range(2000)})
    daily = spark.createDataFrame(rows, ", ".join(f"{c} {'date' if c == 'report_date' else 'string'}" for c in SHEET_ORDER))
    published = publish_sorted(daily, str(tmp_path / "out"), files=5)
    expected = sorted(rows, key=lambda r: (r[0], *((t is not None, t or "") for t in r[1:])))
    names = sorted(p for p in os.listdir(tmp_path / "out") if p.endswith(".parquet"))
    assert len(names) == 5
    read = [tuple(r) for name in names for r in spark.read.parquet(str(tmp_path / "out" / name)).select(*SHEET_ORDER, "position").collect()]
    assert [r[:-1] for r in read] == expected
    first = sum(r[0] == date(2025, 9, 1) for r in rows)
    assert [r[-1] for r in read] == [*range(1, first + 1), *range(1, len(rows) - first + 1)]
    assert published.count() == len(rows)


def test_daily_sketches_add_up_to_distinct_orders(spark):
    lines = spark.range(60_000).select(F.lit("A").alias("store"), F.expr("date_add(DATE'2025-09-01', int(id % 10))").alias("report_date"), (F.col("id") % 20_000).cast("string").alias("order_no"))
    sketches = lines.groupBy("store", "report_date").agg(F.hll_sketch_agg("order_no", F.lit(14)).alias("orders"))
    (row,) = distinct_orders(sketches, "month", F.trunc("report_date", "month")).collect()
    assert row.month == date(2025, 9, 1) and abs(row.approx_orders - 20_000) < 0.05 * 20_000


def _run(stream, folder, schema):
    writer = stream.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return stream.sparkSession.read.schema(schema).parquet(f"{folder}/out")
