"""Promotion rule entries: parse, validate and type them.

Two rule files exist: ``rewards`` (a flat promotion spend charged per day) and
``purchases`` (arranged purchases per day). Each entry is a JSON object with a
start date, an end date, a product and the value. Entries are parsed with
Spark's VARIANT type so JSON types can be checked exactly (a number, a numeric
string and a boolean are told apart) without any Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions import normalize_id, parse_loose_ymd

# Value key of each rule file.
VALUE_KEYS = {"rewards": "reward", "purchases": "purchase_count"}

RULE_COLUMNS = ["rule_file", "seq", "entry_id", "product_id", "start_date", "end_date", "value"]

# Largest value that still fits a bigint after truncation.
_MAX_VALUE = 9223372036854775807


def _field(v: Column, key: str, as_type: str = "variant") -> Column:
    return F.try_variant_get(v, f"$.{key}", as_type)


def _json_type(v: Column, key: str) -> Column:
    return F.schema_of_variant(_field(v, key))


def _value_key() -> Column:
    expr = None
    for rule_file, key in VALUE_KEYS.items():
        expr = (F.when if expr is None else expr.when)(F.col("rule_file") == rule_file, F.lit(key))
    return expr


def _parse_whole(text: Column) -> Column:
    """The text as one JSON value; null if it is none or if more follows it.

    The parser ignores what comes after the first value. In a list with a last
    item of our own, more text breaks the list or shifts that item.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    return F.when(F.try_variant_get(listed, "$[1]", "string") == "end", F.try_parse_json(text))


def parse_rule_entries(rule_entries: DataFrame, scope=()) -> DataFrame:
    """Every entry with its parsed fields, ``valid`` flag and reject ``reason``.

    Reasons, first that applies: not_json, not_object, missing_key, bad_date,
    bad_value. ``scope`` names further columns to keep.
    """
    v = _parse_whole(F.col("entry_json"))
    df = rule_entries.select(
        *scope, "entry_id", "rule_file", "seq", v.alias("v"), _value_key().alias("value_key")
    )
    v = F.col("v")
    is_reward = F.col("rule_file") == "rewards"
    value = F.when(is_reward, _field(v, "reward")).otherwise(_field(v, "purchase_count"))
    value_type = F.schema_of_variant(value)
    df = df.withColumns(
        {
            "start_type": _json_type(v, "start_date"),
            "end_type": _json_type(v, "end_date"),
            "start_date": parse_loose_ymd(_field(v, "start_date", "string")),
            "end_date": parse_loose_ymd(_field(v, "end_date", "string")),
            "value_raw": value,
            "value_type": value_type,
            "has_product": _field(v, "product_id").isNotNull(),
        }
    )
    number = F.col("value_type").isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | F.col(
        "value_type"
    ).startswith("DECIMAL")
    as_number = F.try_variant_get(F.col("value_raw"), "$", "decimal(38,18)")
    as_double = F.try_variant_get(F.col("value_raw"), "$", "double")
    number_value = F.coalesce(F.floor(as_number), F.floor(as_double).try_cast("decimal(38,0)"))
    bool_value = F.try_variant_get(F.col("value_raw"), "$", "boolean").cast("bigint")
    value_long = (
        F.when(F.col("value_type") == "BOOLEAN", bool_value)
        .when(number & (number_value >= 0) & (number_value <= _MAX_VALUE), number_value.cast("bigint"))
    )
    reason = (
        F.when(F.col("v").isNull(), F.lit("not_json"))
        .when(~F.schema_of_variant("v").startswith("OBJECT"), F.lit("not_object"))
        .when(
            F.col("start_type").isNull()
            | F.col("end_type").isNull()
            | ~F.col("has_product")
            | F.col("value_key").isNull()
            | F.col("value_raw").isNull(),
            F.lit("missing_key"),
        )
        .when(
            (F.col("start_type") != "STRING")
            | (F.col("end_type") != "STRING")
            | F.col("start_date").isNull()
            | F.col("end_date").isNull(),
            F.lit("bad_date"),
        )
        .when(value_long.isNull(), F.lit("bad_value"))
    )
    return df.withColumns(
        {
            "value": value_long,
            "product_id": normalize_id(_field(v, "product_id", "string")),
            "reason": reason,
        }
    ).withColumn("valid", F.col("reason").isNull())


def rules_load(rule_entries: DataFrame) -> DataFrame:
    """Valid rules: one row per entry that passes validation."""
    return parse_rule_entries(rule_entries).where("valid").select(*RULE_COLUMNS)


def rule_entry_rejects(rule_entries: DataFrame) -> DataFrame:
    """Entries that validation skips, with the first failing reason."""
    return (
        parse_rule_entries(rule_entries)
        .where(~F.col("valid"))
        .select("rule_file", "seq", "entry_id", "reason")
    )


def entries_of_document(documents: DataFrame, text: Column, rule_file: str, keep=()) -> DataFrame:
    """The entries of rule documents ``{"<rule_file>": [entry, ...]}``, one row each
    with its position as ``seq`` and its JSON text. A document of another shape
    has none. ``keep`` names columns of ``documents`` to carry along."""
    entries = F.try_variant_get(_parse_whole(text), f"$.{rule_file}", "array<variant>")
    found = documents.select(*keep, F.posexplode(entries).alias("seq", "entry"))
    return found.select(
        *keep, F.lit(rule_file).alias("rule_file"), F.col("seq").cast("bigint").alias("seq"), F.to_json("entry").alias("entry_json")
    )


def read_rule_files(spark, paths: dict) -> DataFrame:
    """Rule entries straight from the two JSON rule files.

    ``paths`` maps a rule file name (``rewards``, ``purchases``) to the path
    of its JSON document ``{"<name>": [entry, ...]}``. Each array element
    becomes one row with its position as ``seq`` and its JSON text; a missing,
    empty, malformed or wrongly shaped file yields no rows.
    """
    from storeledger.sources.sinks import table_exists

    frames = []
    for rule_file, path in paths.items():
        if not table_exists(spark, path):
            continue
        frames.append(entries_of_document(spark.read.text(path, wholetext=True), F.col("value"), rule_file))
    if not frames:
        return spark.createDataFrame([], "rule_file string, seq bigint, entry_json string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
