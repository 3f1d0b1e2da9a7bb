"""One object that wires the raw tables into the shared intermediate frames.

Every property is a lazy DataFrame; nothing runs until a job writes or
collects. Queries built from the same ``Ledger`` share plan fragments, so
Spark can reuse exchanges between them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators.metrics import STORE_REPORT_COLUMNS, report_metrics
from storeledger.operators.orders import conform_order_lines, option_summary, order_counts
from storeledger.operators.pricing import fallback_decisions, match_catalog, apply_pricing
from storeledger.operators.rules import REWARD_FILE, SEED_FILE, rule_segments, with_rule_ranges
from storeledger.sources import catalog as catalog_src
from storeledger.sources import landing
from storeledger.sources import rules as rules_src
from storeledger.session import ensure_checkpoint_dir
from storeledger.sources.tables import read_table

LAYOUT_COLUMNS = ["id_header", "qty_header", "status_header", "has_name", "has_option", "has_line_no"]


# Budget for broadcasting a measured dimension (session setting
# DIMENSION_BUDGET_KEY). A per-file or per-batch table of a few million rows
# fits it; broadcasting it keeps the order lines from being shuffled just to
# meet it. Above the budget the planner's shuffle join applies.
DIMENSION_BUDGET_KEY = "spark.storeledger.dimensionBroadcastBytes"
DEFAULT_DIMENSION_BUDGET = 256 << 20

# Assumed widths, in bytes, of variable-length values when estimating a row.
_STRING_BYTES = 48
_ARRAY_BYTES = 160


def estimated_row_bytes(schema) -> int:
    """A generous per-row size of ``schema`` in Spark's binary row format."""
    from pyspark.sql import types as T

    total = 8  # row header
    for field in schema.fields:
        t = field.dataType
        if isinstance(t, (T.StringType, T.BinaryType)):
            total += 8 + _STRING_BYTES
        elif isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
            total += 8 + _ARRAY_BYTES
        else:
            total += 8
    return total


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast for a stored frame whose measured size (its row count
    times :func:`estimated_row_bytes`) fits the dimension budget or the
    session's broadcast threshold, whichever is larger; otherwise leave the
    join to the planner (a shuffle join, which scales to any size).

    Checkpointed frames carry the size estimate of the plan they came from,
    which for anything derived from the order lines is huge, so the planner
    would never broadcast them on its own.
    """
    conf = df.sparkSession.conf
    threshold = _bytes(conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b"))
    budget = max(threshold, _bytes(conf.get(DIMENSION_BUDGET_KEY, str(DEFAULT_DIMENSION_BUDGET))))
    if threshold >= 0 and rows * estimated_row_bytes(df.schema) <= budget:
        return F.broadcast(df)
    return df


def _bytes(text: str) -> int:
    text = text.strip().lower()
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    for suffix in ("kb", "mb", "gb", "tb", "k", "m", "g", "t", "b"):
        if text.endswith(suffix):
            number = text[: -len(suffix)]
            return int(float(number) * units.get(suffix[0], 1))
    return int(text)


# Below this stored size a scan is cheap enough in a few tasks.
SPREAD_MIN_BYTES = 4 << 20


def spread_scan(df: DataFrame) -> DataFrame:
    """Give a fact-table scan at least as many partitions as the cluster has
    cores.

    A table stored as a few large row groups scans in a few tasks, and every
    per-line step after it would run at that width. Only then is it
    repartitioned (round robin, after column pruning); a table stored as many
    files, as it is at scale, is left alone and costs no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(str(size)) >= SPREAD_MIN_BYTES and df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class Ledger:
    """Raw input tables plus the derived frames every report needs.

    Give each table as a DataFrame, or a ``tables_dir`` holding
    ``<name>.parquet`` for those not given.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str | None = None,
        *,
        root: str | Column = "/landing",
        checkpoint: bool = True,
        file_choice: str = "latest",
        files_with_rows: DataFrame | None = None,
        only: DataFrame | None = None,
        paired: bool = True,
        batches: DataFrame | None = None,
        scope=(),
        **tables: DataFrame,
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = root
        self.checkpoint = checkpoint
        if file_choice not in ("latest", "earliest"):
            raise ValueError("file_choice must be 'latest' or 'earliest'")
        self.file_choice = file_choice
        # Precomputed ids of files that have order lines (skips that scan).
        self.files_with_rows = files_with_rows
        # Report only on these (store, report_date) batches, of one scope each.
        self.only = only
        # Whether a batch waits for its performance export.
        self.paired = paired
        # Report on exactly these (store, report_date, order_file_id) instead
        # of pairing the landed files.
        self._batches = batches
        # Columns of export_files, catalog_rows and rule_entries that keep
        # independent sellers apart; each is then reported on alone.
        self.scope = list(scope)
        self._tables = dict(tables)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.tables_dir is None:
                raise ValueError(f"no table {name!r} given and no tables_dir to read it from")
            df = read_table(self.spark, self.tables_dir, name)
            if name == "order_lines":
                df = spread_scan(df)
            self._tables[name] = df
        return self._tables[name]

    def for_batches(self, batches: DataFrame) -> Ledger:
        """A ledger over the same tables that reports on exactly ``batches``
        (store, report_date, order_file_id), whatever has landed since."""
        other = Ledger(
            self.spark, self.tables_dir, root=self.root, checkpoint=self.checkpoint, files_with_rows=self.files_with_rows,
            batches=batches, scope=self.scope, **self._tables,
        )
        # What does not depend on the batches is shared.
        shared = ("arrivals", "files", "file_rows", "catalog_rows", "catalog_size", "catalog", "rep_prices", "parsed_rules", "rules", "rule_ranges")
        other.__dict__.update({name: self.__dict__[name] for name in shared if name in self.__dict__})
        return other

    def materialize(self, df: DataFrame, dimension: bool = True) -> DataFrame:
        """Cut the lineage of a shared dimension (one row per file, batch,
        catalog key or rule) by checkpointing it to the session's checkpoint
        folder. Every query built on it then reads the stored rows instead of
        re-deriving them through several small shuffles, and a lost executor
        costs a re-read rather than a recomputation."""
        if not self.checkpoint:
            return df
        ensure_checkpoint_dir(self.spark)
        stored = df.checkpoint(eager=True)
        if not dimension:
            return stored
        return broadcast_if_small(stored, stored.count())

    # ---- landing folder -------------------------------------------------
    @cached_property
    def arrivals(self) -> DataFrame:
        return landing.classify_arrivals(self.table("export_files"), self.root)

    @cached_property
    def manifest(self) -> DataFrame:
        return self.arrivals.select(*landing.MANIFEST_COLUMNS)

    @cached_property
    def files(self) -> DataFrame:
        """One row per arrival: classification, reject reason, layout."""
        lines = None if self.files_with_rows is not None else self.table("order_lines")
        files = landing.file_table(self.arrivals, lines, self.files_with_rows)
        if not self.checkpoint:
            self.file_rows = None
            return files
        ensure_checkpoint_dir(self.spark)
        stored = files.checkpoint(eager=True)
        self.file_rows = stored.count()
        return broadcast_if_small(stored, self.file_rows)

    @cached_property
    def rejects(self) -> DataFrame:
        return landing.ingest_rejects(self.files)

    @cached_property
    def usable_orders(self) -> DataFrame:
        return landing.usable_order_arrivals(self.files)

    @cached_property
    def batches(self) -> DataFrame:
        """Ready batches with their latest and earliest usable order file."""
        if self._batches is not None:
            return self._batches
        # At most one row per file, so the file count bounds its size.
        batches = landing.ready_batches(self.files, self.scope, self.paired)
        if self.only is not None:
            batches = batches.join(self.only, [*self.scope, "store", "report_date"], "left_semi")
        return broadcast_if_small(batches, self.file_rows) if self.checkpoint else batches

    @cached_property
    def pairing(self) -> DataFrame:
        return self.batches.select(*landing.PAIRING_COLUMNS)

    @cached_property
    def current_files(self) -> DataFrame:
        """One row per batch's current order file with its layout."""
        return self.materialize(
            self.batches.select(F.col(self._file_column).alias("file_id"), *self.scope, "store", "report_date").join(
                self.files.select("file_id", *LAYOUT_COLUMNS), "file_id"
            )
        )

    @property
    def _file_column(self) -> str:
        return "order_file_id" if self.file_choice == "latest" else "first_order_file_id"

    @cached_property
    def usable_files(self) -> DataFrame:
        """Every usable order file with its layout."""
        return self.usable_orders.select("file_id", "store", "report_date", *LAYOUT_COLUMNS)

    # ---- order lines ----------------------------------------------------
    @cached_property
    def usable_lines(self) -> DataFrame:
        return conform_order_lines(self.table("order_lines"), self.usable_files)

    @cached_property
    def current_raw_lines(self) -> DataFrame:
        """Raw order_lines rows of every ready batch's current order file, with
        the batch key and the file's layout."""
        return self.table("order_lines").join(self.current_files, "file_id")

    @cached_property
    def current_lines(self) -> DataFrame:
        """Conformed lines of every ready batch's current order file."""
        lines = self.table("order_lines")
        if self.only is not None or self._batches is not None:
            # Files that land together have near ids, so Parquet can skip the
            # row groups of all others by this range.
            low, high = self.current_files.agg(F.min("file_id"), F.max("file_id")).first()
            lines = lines.where(F.col("file_id").between(low, high))
        return conform_order_lines(lines, self.current_files, extra=self.scope)

    # ---- catalog and rules ----------------------------------------------
    @cached_property
    def catalog_rows(self) -> DataFrame:
        return catalog_src.conform_catalog(self.table("catalog_rows"))

    @cached_property
    def catalog(self) -> DataFrame:
        return self._catalog_part(catalog_src.catalog_load(self.table("catalog_rows"), self.scope))

    @cached_property
    def rep_prices(self) -> DataFrame:
        return self._catalog_part(catalog_src.rep_price_lookup(self.table("catalog_rows"), self.scope))

    def _catalog_part(self, df: DataFrame) -> DataFrame:
        """Something with no more rows than the catalog sheet, to be broadcast if that is small."""
        if self.scope:
            # Sellers' catalogs come out of workbooks, which are opened only once this way.
            return self.materialize(df)
        return broadcast_if_small(df, self.catalog_size) if self.checkpoint else df

    @cached_property
    def catalog_size(self) -> int:
        return self.table("catalog_rows").count()

    @cached_property
    def parsed_rules(self) -> DataFrame:
        return rules_src.parse_rule_entries(self.table("rule_entries"), self.scope)

    @cached_property
    def rules(self) -> DataFrame:
        return self.parsed_rules.where("valid").select(*self.scope, *rules_src.RULE_COLUMNS)

    @cached_property
    def rule_ranges(self) -> dict[str, DataFrame]:
        """For each promotion value, the ranges of days on which one rule of a product counts."""
        # Of entries with the same number, the smaller value counts.
        segments = rule_segments(self.rules.withColumn("entry_id", F.col("value")), self.scope)
        stored = self.materialize(segments, dimension=False)
        rows = {r.rule_file: r["count"] for r in stored.groupBy("rule_file").count().collect()} if self.checkpoint else {}
        found = {}
        for name, rule_file in (("reward", REWARD_FILE), ("seed_count", SEED_FILE)):
            held = stored.where(F.col("rule_file") == rule_file).select(*self.scope, "product_id", "start_date", "end_date", "value")
            found[name] = broadcast_if_small(held, rows.get(rule_file, 0)) if self.checkpoint else held
        return found

    # ---- store report ---------------------------------------------------
    @cached_property
    def summary(self) -> DataFrame:
        """Option summary rows (the report grain), stored once: the catalog
        match, the per-batch fallback decision and the rule lookup all read
        it, and it is much smaller than the lines it comes from."""
        return self.materialize(option_summary(self.current_lines, self.scope), dimension=False)

    @cached_property
    def matched(self) -> DataFrame:
        return match_catalog(self.summary, self.catalog, self.scope)

    @cached_property
    def fallback(self) -> DataFrame:
        # One row per batch, so the file count bounds its size, too.
        decisions = fallback_decisions(self.matched, self.scope)
        return broadcast_if_small(decisions, self.file_rows) if self.checkpoint else decisions

    @cached_property
    def priced(self) -> DataFrame:
        return apply_pricing(self.matched, self.fallback, self.scope)

    @cached_property
    def store_report_flagged(self) -> DataFrame:
        """The store report plus ``priced`` (whether a margin rate was found)."""
        return build_store_report(
            self.priced, self.rep_prices, self.rule_ranges, order_counts(self.current_lines, self.scope),
            keep=["priced"], scope=self.scope,
        )

    @cached_property
    def store_report(self) -> DataFrame:
        return self.store_report_flagged.select(*self.scope, *STORE_REPORT_COLUMNS)


def build_store_report(
    priced: DataFrame, rep_prices: DataFrame, rule_ranges: dict[str, DataFrame], counts: DataFrame, keep=(), scope=()
) -> DataFrame:
    """Assemble the store report from priced option rows, representative
    prices, the ranges of promotion rules and order counts.

    Prices and rules are small next to the option rows and meet them by broadcast,
    so that only the order counts need a shuffle, and that only if they are read."""
    df = charge_promotions(with_rule_ranges(priced, rule_ranges, scope=scope), rep_prices, scope).join(
        counts, [*scope, "store", "report_date", "product_id", "option"], "left"
    )
    zero = F.lit(0).cast("bigint")
    df = df.withColumns({c: F.coalesce(F.col(c), zero) for c in ("order_count", "refund_count")})
    return report_metrics(df).select(*scope, *STORE_REPORT_COLUMNS, *keep)


def with_promotions(priced: DataFrame, rep_prices: DataFrame, rule_values: DataFrame, scope=(), values=("reward", "seed_count")) -> DataFrame:
    """Priced option rows with the representative price and the rule values,
    which only a representative option carries. Rule values are per product and
    day, or per store as well."""
    keys = [*scope, *(["store"] if "store" in rule_values.columns else []), "product_id", "report_date"]
    return charge_promotions(priced.join(rule_values, keys, "left"), rep_prices, scope, values)


def charge_promotions(df: DataFrame, rep_prices: DataFrame, scope=(), values=("reward", "seed_count")) -> DataFrame:
    """Add the representative price, and keep the rule values on representative options only."""
    df = df.join(rep_prices.select(*scope, "product_id", "rep_price"), [*scope, "product_id"], "left")
    zero = F.lit(0).cast("bigint")
    charged = {c: F.when(F.col("is_rep"), F.coalesce(F.col(c), zero)).otherwise(zero) for c in values}
    return df.withColumns({"seed_unit_price": F.coalesce(F.col("rep_price"), F.lit(0.0)), **charged})
