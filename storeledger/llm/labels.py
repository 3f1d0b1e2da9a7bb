"""Labelled rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(id_col: Column) -> Column:
    """True for the fifth of all ids that classifiers never learn from."""
    return F.coalesce(F.crc32(id_col.cast("string")) % FOLDS == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Up to ``max_rows`` labelled texts (``id``, ``text``, ``label``) that are not held out.

    The rows with the smallest hashed ids are taken, so reruns take the same ones.
    Rows without id or label are left out; label values other than 0 count as 1.
    """
    known = labels.select(labels[id_col].alias("id"), (labels[label_col] != 0).cast("int").alias("label"))
    known = known.where(F.col("id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("id")))
    chosen = known.orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return texts.join(F.broadcast(chosen), "id")
