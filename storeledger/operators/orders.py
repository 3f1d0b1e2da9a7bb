"""Order lines: conform raw cells into typed lines, then summarise per option.

The conform step is a join of the lines with a one-row-per-file table that
already knows which alias header each file uses, so the per-line work is a
handful of ``CASE`` expressions inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions import exact_sum, normalize_id, normalize_option, parse_decimal
from storeledger.sources.landing import ID_HEADERS, QUANTITY_HEADERS, STATUS_HEADERS

# Claim statuses that refund the whole line: cancelled, return requested,
# returned, being collected. Compared exactly.
REFUND_STATUSES = ["취소완료", "반품요청", "반품완료", "수거중"]

# Status given to every line of a file that has no status header ("normal").
DEFAULT_STATUS = "정상"

BATCH_KEYS = ["store", "report_date"]
OPTION_KEYS = BATCH_KEYS + ["product_id", "product_name", "option"]

CONFORMED_COLUMNS = [
    "file_id", "store", "report_date", "product_id", "product_name", "option",
    "quantity", "claim_status", "is_refund", "refund_quantity", "order_line_id",
]


def _cell_of(header: Column, aliases) -> Column:
    """The cell of whichever alias the file uses (null when it has none)."""
    expr = None
    for alias, column in aliases:
        expr = (F.when if expr is None else expr.when)(header == alias, F.col(column))
    return expr


def order_quantity(qty_header: Column) -> Column:
    """Units of a line: the quantity cell read as a decimal number; 1 when the
    file has no quantity header or the cell is blank or unparseable."""
    return F.coalesce(parse_decimal(_cell_of(qty_header, QUANTITY_HEADERS)), F.lit(1.0))


def quantity_defaulted(qty_header: Column) -> Column:
    """True when :func:`order_quantity` fell back to 1."""
    return parse_decimal(_cell_of(qty_header, QUANTITY_HEADERS)).isNull()


def conform_order_lines(order_lines: DataFrame, files: DataFrame, extra=()) -> DataFrame:
    """Typed order lines with refund flags.

    ``files`` has one row per usable file: ``file_id``, ``store``,
    ``report_date`` and the layout columns of
    :func:`storeledger.sources.landing.file_layouts`. Repeated rows stay.
    ``extra`` names other columns of either to carry along unchanged.
    """
    # Worked out once, although a file without a name column needs it twice.
    product_id = normalize_id(_cell_of(F.col("id_header"), ID_HEADERS))
    lines = order_lines.join(files, "file_id").withColumn("canonical_id", product_id)
    status = F.when(F.col("status_header").isNull(), F.lit(DEFAULT_STATUS)).otherwise(
        _cell_of(F.col("status_header"), STATUS_HEADERS)
    )
    conformed = lines.select(
        "file_id",
        "store",
        "report_date",
        F.col("canonical_id").alias("product_id"),
        F.when(F.col("has_name"), F.col("product_name"))
        .otherwise(F.col("canonical_id"))
        .alias("product_name"),
        normalize_option(F.col("option_info")).alias("option"),
        order_quantity(F.col("qty_header")).alias("quantity"),
        status.alias("claim_status"),
        F.col("order_line_no").alias("order_line_id"),
        *extra,
    )
    is_refund = F.coalesce(F.col("claim_status").isin(REFUND_STATUSES), F.lit(False))
    conformed = conformed.withColumn("is_refund", is_refund).withColumn(
        "refund_quantity", F.when(is_refund, F.col("quantity")).otherwise(F.lit(0.0))
    )
    return conformed.select(*CONFORMED_COLUMNS, *extra)


def option_summary(lines: DataFrame, scope=()) -> DataFrame:
    """Units and refunded units per batch and (product_id, product_name, option).

    Lines without a product name are left out, as the reports do; they still
    count in the order counts.
    """
    return (
        lines.where(F.col("product_name").isNotNull())
        .groupBy(*scope, *OPTION_KEYS)
        .agg(
            exact_sum("quantity").alias("quantity"),
            exact_sum("refund_quantity").alias("refund_quantity"),
        )
    )


def order_counts(lines: DataFrame, scope=()) -> DataFrame:
    """Distinct order lines and distinct refunded order lines per batch and
    (product_id, option).

    Two plain aggregations instead of ``count(DISTINCT)``: the first is keyed
    by the line id too, so a product with a huge share of lines still spreads
    over many tasks, and partial aggregation removes repeats before each
    shuffle.
    """
    keys = [*scope, *BATCH_KEYS, "product_id", "option"]
    per_line = (
        lines.where(F.col("order_line_id").isNotNull())
        .groupBy(*keys, "order_line_id")
        .agg(F.max(F.col("is_refund").cast("int")).alias("refunded"))
    )
    return per_line.groupBy(*keys).agg(
        F.count("*").alias("order_count"), F.sum("refunded").cast("bigint").alias("refund_count")
    )
