"""Delete repeated runs of lines, keeping the first copy.

The lines of each document are a sequence of line ids. Prefix doubling names all runs
of 1, 2, 4, ... lines: a run of 2k lines is named by the names of its two halves. Runs
of one name are the suffixes that a suffix array holds next to each other with a common
prefix of that length, so no sorting is needed to find them. Only runs that occur again
are carried to the next length, which stops when none is left. A line is deleted where
the longest named run through it has an earlier copy. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.text import WORD_PATTERN
from storeledger.session import ensure_checkpoint_dir


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that hold a word: their number among these (``n``) and among all lines (``pos``), and a 128-bit line id."""
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("pos"), line.alias("line")))
    filled = docs.select("key", "id", F.posexplode(F.filter(numbered, lambda x: F.trim(F.translate(x["line"], "\t\r\x0b\x0c", "    ")) != "")).alias("n", "x"))
    line = F.col("x.line")
    return filled.select("key", "id", "n", F.col("x.pos").alias("pos"), F.regexp_count(line, F.lit(WORD_PATTERN)).alias("words"), F.xxhash64(line).alias("a"), F.xxhash64(line, F.lit(1)).alias("b"))


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Runs of lines to delete: (key, id, start, end), both ends included, from ``docs`` (key, id, text)."""
    lines = _lines(docs)
    runs, length, found = lines, 1, None
    while True:
        again = runs.groupBy("a", "b").agg(F.count("*").alias("copies"), F.min(F.struct("id", "key", "n")).alias("first")).where("copies > 1")
        later = (F.struct("id", "key", "n") > F.col("first")).alias("later")
        columns = ["key", "id", "n", "a", "b", later] + (["pos", "words"] if length == 1 else [])
        runs = runs.join(again, ["a", "b"]).select(*columns)
        if length == 1:
            runs = runs.dropDuplicates(["key", "id", "n"])  # rows that repeat as a whole count once
        runs = runs.checkpoint()
        level = runs.where("later")
        if length == 1:
            single = level.select("key", "id", "n", "pos", "words")
        else:
            level = level.select("key", "id", "n", F.lit(length).alias("length"))
            found = level if found is None else found.union(level)
        if runs.isEmpty():
            break
        half = runs.select(F.col("key").alias("key2"), F.col("id").alias("id2"), (F.col("n") - length).alias("n2"), F.col("a").alias("a2"), F.col("b").alias("b2"))
        same = (F.col("key") == F.col("key2")) & F.col("id").eqNullSafe(F.col("id2")) & (F.col("n") == F.col("n2"))
        runs = runs.join(half, same).select("key", "id", "n", F.xxhash64("a", "a2").alias("a"), F.xxhash64("b", "b2", F.lit(1)).alias("b"))
        length *= 2
    # Every line of a repeated run is itself a repeated run of one line, which brings its place and words.
    marks = single.withColumn("length", F.lit(1))
    if found is not None:
        marks = marks.unionByName(found, allowMissingColumns=True)
    marks = marks.groupBy("key", "id", "n").agg(F.max("length").alias("length"), F.max("pos").alias("pos"), F.max("words").alias("words"))
    order = Window.partitionBy("key", "id").orderBy("n")
    before = F.max(F.col("n") + F.col("length")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    marks = marks.withColumn("fresh", F.coalesce((F.col("n") >= before).cast("int"), F.lit(1)))
    marks = marks.withColumn("run", F.sum("fresh").over(order))
    runs = marks.groupBy("key", "id", "run").agg(F.min("pos").alias("start"), F.max("pos").alias("end"), F.sum("words").alias("words"))
    return runs.where(F.col("words") >= min_words).select("key", "id", "start", "end")


def dedupe_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 1) -> DataFrame:
    """``docs`` without the later copies of repeated line runs, and with ``lines`` and ``lines_removed`` counted.

    Runs are compared over all documents, also within one. The first copy, by id (null
    first) and then place, stays. By default every later copy goes, however short; a
    caller can let runs of fewer than ``min_words`` words stay.
    Blank lines count in no run but go with the run around them. Rows with equal id and
    text are one document and get the same result. Null texts stay null with 0 lines.
    The input's other columns are kept; ones called like the two counts are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = F.xxhash64(docs[id_col], docs[text_col])
    runs = repeated_runs(docs.select(key.alias("key"), docs[id_col].alias("id"), docs[text_col].alias("text")), min_words)
    runs = runs.groupBy(F.col("key").alias("run_key"), F.col("id").alias("run_id")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("runs"))
    joined = docs.alias("d").join(runs, (key == F.col("run_key")) & docs[id_col].eqNullSafe(F.col("run_id")), "left")
    lines, cut = F.split(F.col(f"d.`{text_col}`"), "\n"), F.coalesce("runs", F.array().cast("array<struct<start:int,end:int>>"))
    # What is kept lies between one run's end and the next one's start.
    starts = F.concat(F.array(F.lit(0)), F.transform(cut, lambda r: r["end"] + 1))
    ends = F.concat(F.transform(cut, lambda r: r["start"]), F.array(F.size(lines)))
    kept = F.flatten(F.transform(F.arrays_zip(starts.alias("s"), ends.alias("e")), lambda g: F.slice(lines, g["s"] + 1, g["e"] - g["s"])))
    text = F.when(F.col("runs").isNull(), F.col(f"d.`{text_col}`")).otherwise(F.array_join(kept, "\n"))
    removed = F.aggregate(cut, F.lit(0), lambda n, r: n + r["end"] - r["start"] + 1)
    own = [text.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns if c not in ("lines", "lines_removed")]
    return joined.select(*own, F.greatest(F.size(lines), F.lit(0)).alias("lines"), removed.alias("lines_removed"))
