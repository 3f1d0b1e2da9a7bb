"""The landing folder: classify arrivals, quarantine unreadable order exports
and pair order with performance exports per store-day.

A *batch* is one ``(store, report_date)``. It is ready once a usable order
export and a performance export have both landed; the latest usable order
file is the batch's *current* file and the only one its report reads.

Everything here works on one row per file, so the tables are small next to
the order lines; the only contact with the order lines is a distinct list of
the file ids that have rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Export file names. <d> is YYYY-MM-DD. The order export name is exact; the
# performance export may carry any suffix after its date.
ORDER_NAME_PATTERN = r"^스마트스토어_주문조회_([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx$"
PERFORMANCE_NAME_PATTERN = r"^상품성과_([0-9]{4}-[0-9]{2}-[0-9]{2}).*\.xlsx$"

# Largest export accepted, in bytes (100 MiB).
MAX_EXPORT_BYTES = 104857600

# First eight bytes of an encrypted (OLE compound) workbook, hex upper case.
ENCRYPTED_SIGNATURE = "D0CF11E0A1B11AE1"

# Order sheet headers. Each alias list is in priority order, with the
# order_lines column that holds the cell of that header.
ID_HEADERS = [("상품번호", "product_no"), ("상품ID", "product_code")]
QUANTITY_HEADERS = [
    ("수량", "qty"),
    ("결제수량", "paid_qty"),
    ("주문수량", "order_qty"),
    ("상품수량", "item_qty"),
    ("결제상품수량", "paid_item_qty"),
]
STATUS_HEADERS = [
    ("클레임상태", "claim_status"),
    ("상태", "status"),
    ("주문상태", "order_status"),
    ("처리상태", "proc_status"),
    ("배송상태", "delivery_status"),
    ("주문처리상태", "order_proc_status"),
    ("결제상태", "pay_status"),
]
NAME_HEADER = "상품명"
OPTION_HEADER = "옵션정보"
LINE_NO_HEADER = "상품주문번호"

MANIFEST_COLUMNS = [
    "file_id", "path", "arrived_at", "store", "report_date", "kind", "accepted", "reason",
]


def _file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def _store(path: Column, root: str | Column) -> Column:
    parent = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    root = F.lit(root.rstrip("/")) if isinstance(root, str) else root
    store = F.regexp_extract(parent, r"([^/]*)$", 1)
    return F.when((parent == root) | (store == ""), F.lit(None)).otherwise(store)


def classify_arrivals(export_files: DataFrame, root: str | Column = "/landing") -> DataFrame:
    """Every arrival with its store, report date, kind and acceptance.

    Keeps the input columns (headers, content hash, size) for later steps and
    adds ``store``, ``report_date``, ``kind``, ``accepted`` and ``reason``.
    The reason is the first failing check of: not_xlsx, lock_file, too_large,
    no_store, unknown_name, bad_date. Encrypted workbooks are accepted.
    ``root`` is the landing folder, or a column with each file's own.
    """
    path = F.col("path")
    export_files = export_files.withColumn("file_name", _file_name(path))
    name = F.col("file_name")
    order_date = F.regexp_extract(name, ORDER_NAME_PATTERN, 1)
    perf_date = F.regexp_extract(name, PERFORMANCE_NAME_PATTERN, 1)
    kind = (
        F.when(name.rlike(ORDER_NAME_PATTERN), F.lit("order"))
        .when(name.rlike(PERFORMANCE_NAME_PATTERN), F.lit("performance"))
    )
    date_text = F.when(kind == "order", order_date).when(kind == "performance", perf_date)
    df = export_files.withColumns(
        {
            "store": _store(path, root),
            "kind": kind,
            "report_date": F.try_to_date(date_text, "yyyy-MM-dd"),
        }
    )
    reason = (
        F.when(~F.lower(name).endswith(".xlsx"), F.lit("not_xlsx"))
        .when(name.startswith("~"), F.lit("lock_file"))
        .when(F.col("size_bytes") > MAX_EXPORT_BYTES, F.lit("too_large"))
        .when(F.col("store").isNull(), F.lit("no_store"))
        .when(F.col("kind").isNull(), F.lit("unknown_name"))
        .when(F.col("report_date").isNull(), F.lit("bad_date"))
    )
    return df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def export_manifest(export_files: DataFrame, root: str = "/landing") -> DataFrame:
    """One row per arrival: store, report date, kind, accepted and the reason."""
    return classify_arrivals(export_files, root).select(*MANIFEST_COLUMNS)


def _first_listed(headers: Column, aliases) -> Column:
    """The first of ``aliases``, in their order of priority, that the file's headers hold."""
    return F.coalesce(*[F.when(F.array_contains(headers, a), F.lit(a)) for a, _ in aliases])


def file_layouts(arrivals: DataFrame) -> DataFrame:
    """Per file with a header row: the alias used for ID, quantity and status,
    and whether the name, option and order-line-number headers exist."""
    h = F.col("headers")
    return arrivals.where(h.isNotNull()).select(
        "file_id",
        _first_listed(h, ID_HEADERS).alias("id_header"),
        _first_listed(h, QUANTITY_HEADERS).alias("qty_header"),
        _first_listed(h, STATUS_HEADERS).alias("status_header"),
        F.array_contains(h, NAME_HEADER).alias("has_name"),
        F.array_contains(h, OPTION_HEADER).alias("has_option"),
        F.array_contains(h, LINE_NO_HEADER).alias("has_line_no"),
    )


def files_with_rows(order_lines: DataFrame) -> DataFrame:
    """Distinct file ids that have at least one order line (partial aggregation
    collapses the lines to one row per file before the shuffle)."""
    return order_lines.select("file_id").distinct()


def reject_reason(has_rows: Column) -> Column:
    """Why an accepted order arrival cannot be ingested, first that applies:
    unreadable (no header row), no_id_column, empty (no rows); else null.
    Encrypted workbooks are read with the configured password and pass."""
    h = F.col("headers")
    id_names = [a for a, _ in ID_HEADERS]
    is_order = F.col("accepted") & (F.col("kind") == "order")
    return F.when(is_order, F.when(h.isNull(), F.lit("unreadable"))
        .when(~F.exists(h, lambda x: x.isin(id_names)), F.lit("no_id_column"))
        .when(has_rows.isNull(), F.lit("empty")))


def file_table(arrivals: DataFrame, order_lines: DataFrame, with_rows: DataFrame | None = None) -> DataFrame:
    """One row per arrival with everything later steps need to know about it:
    classification, reject reason, ``usable`` flag and header layout.

    This is the only step that touches the order lines (a distinct list of the
    file ids that have rows); its result is one row per file and small.
    ``with_rows`` may give that list precomputed (a stream records it once per
    arrival), in which case the order lines are not read at all.
    """
    listed = files_with_rows(order_lines) if with_rows is None else with_rows.select("file_id")
    have_rows = listed.withColumn("has_rows", F.lit(True))
    df = arrivals.join(have_rows, "file_id", "left").withColumn(
        "reject_reason", reject_reason(F.col("has_rows"))
    )
    df = df.withColumn(
        "usable",
        F.col("accepted") & (F.col("kind") == "order") & F.col("reject_reason").isNull(),
    )
    return df.drop("has_rows").join(file_layouts(arrivals), "file_id", "left")


def ingest_rejects(files: DataFrame) -> DataFrame:
    """Accepted order arrivals that cannot be ingested, with the reason."""
    return files.where(F.col("reject_reason").isNotNull()).select(
        "file_id", "store", "report_date", F.col("reject_reason").alias("reason")
    )


def usable_order_arrivals(files: DataFrame) -> DataFrame:
    """Accepted order arrivals that are not quarantined."""
    return files.where("usable")


PAIRING_COLUMNS = ["store", "report_date", "order_file_id", "ready_at", "order_arrivals"]


def export_pairing(files: DataFrame) -> DataFrame:
    """Store-days with a usable order export and an accepted performance export.

    ``order_file_id`` is the current order file (latest arrival, ties to the
    larger file id); ``ready_at`` is when the pair first completed.
    """
    return ready_batches(files).select(*PAIRING_COLUMNS)


def ready_batches(files: DataFrame, scope=(), paired: bool = True) -> DataFrame:
    """:func:`export_pairing` plus ``first_order_file_id``, the earliest
    usable order arrival (ties to the smaller file id). ``scope`` names columns
    that keep independent landing folders apart. With ``paired`` false, order
    exports do not wait for the performance export."""
    keys = [*scope, "store", "report_date"]
    orders = files.where("usable").groupBy(*keys).agg(
        F.max_by("file_id", F.struct("arrived_at", "file_id")).alias("order_file_id"),
        F.min_by("file_id", F.struct("arrived_at", "file_id")).alias("first_order_file_id"),
        F.min("arrived_at").alias("first_order_at"),
        F.count("*").alias("order_arrivals"),
    )
    perf = (
        files.where(F.col("accepted") & (F.col("kind") == "performance"))
        .groupBy(*keys)
        .agg(F.min("arrived_at").alias("first_perf_at"))
    )
    return orders.join(perf, keys, "inner" if paired else "left").select(
        *keys,
        "order_file_id",
        F.greatest("first_order_at", "first_perf_at").alias("ready_at"),
        "order_arrivals",
        "first_order_file_id",
    )
