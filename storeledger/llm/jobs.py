"""The corpus jobs over the tables ``documents``, ``labels`` and ``embeddings``.

Each function takes (spark, tables_dir), applies one operator of this package to a
whole table and returns one row for each of its rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.byte_bpe import encode_texts
from storeledger.llm.jaccard import similar_documents
from storeledger.llm.line_dedup import dedupe_lines
from storeledger.llm.mixing import mix_sources, source_key
from storeledger.llm.neighbours import nearest_neighbours
from storeledger.llm.passages import remove_repeats
from storeledger.llm.periodic_runs import collapse_runs, strongest_run
from storeledger.llm.prefix_trie import hashed_ends, prefix_trie
from storeledger.llm.quality import score_quality
from storeledger.llm.token_counts import count_tokens
from storeledger.llm.toxicity import score_toxicity
from storeledger.llm.vector_dedup import near_duplicates
from storeledger.llm.web_archives import archive_pages, read_archives
from storeledger.session import ensure_checkpoint_dir
from storeledger.sources.tables import read_table


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document under a unigram model: doc_id, n_tokens."""
    return count_tokens(read_table(spark, tables_dir, "documents"))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus takes of each document: doc_id, size, source_size, target, taken."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mix = mix_sources(docs, F.array(source_key(docs["source"])))
    by_source = [(source, mix.sizes[source], mix.targets[source]) for source in mix.sizes]
    by_source = spark.createDataFrame(by_source, "key string, source_size long, target double")
    taken = (F.col("mix_size") * F.col("mix_copies")).alias("taken")
    found = mix.documents.join(F.broadcast(by_source), source_key(F.col("source")) == F.col("key"))
    return found.select("doc_id", F.col("mix_size").alias("size"), "source_size", "target", taken)


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document: doc_id, held_out, score, predicted."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def byte_bpe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document encoded and decoded again: doc_id, n_tokens and digests of the ids and of the decoded bytes."""
    coded = encode_texts(read_table(spark, tables_dir, "documents"), decode=True)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document: doc_id, held_out, score, predicted."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector: query_id, rank, vec_id, score."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def vector_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate vectors: vec_id, n_links, component_id, kept."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without repeated line runs: doc_id, text, lines, lines_removed."""
    return dedupe_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "lines", "lines_removed")


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share nine tenths of their word triples: doc_id, n_shingles, component_id."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without passages of 35 words that occur again: doc_id, n_words, n_removed, kept_sha256."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def web_archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read the archives back: page_id, payload_bytes, payload_digest, record_type, refers_to.

    The archives stay below ``spark.checkpoint.dir``.
    """
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    pages = read_table(spark, tables_dir, "pages")
    records = read_archives(archive_pages(pages, folder), folder, payloads=False)
    ids = [F.col(c).cast(pages.schema["page_id"].dataType).alias(n) for c, n in (("id", "page_id"), ("refers_to", "refers_to"))]
    return records.select(ids[0], F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), ids[1])


def periodic_runs_summary(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document: doc_id, n_runs, the run with most periods (start, length, period,
    exponent_milli) and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs).withColumn("top", strongest_run(F.col("runs")))
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(line, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length DIV top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def prefix_trie_summary(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of conversation starts, with a digest of the conversations that end at each."""
    trie = prefix_trie(turns, conversations)
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return trie.nodes.join(hashed_ends(trie.paths), ["a", "b"], "left").drop("a", "b").withColumn("ends_sha256", ends)
