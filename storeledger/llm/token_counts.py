"""Token counts under a unigram model, computed once for each shared prefix.

A unigram model gives every token of its vocabulary a log probability and splits a
pre-token into the most probable row of tokens. The forward pass of that search
needs, for each prefix, the best score of a split that ends there. Pre-tokens that
begin alike have these scores in common, so the distinct ones go into a trie: a
node is scored when it is made, and the node where a pre-token ends holds its count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from storeledger.llm.pretokens import PretokenCache, rank_file, read_ranks
from storeledger.llm.text import text_slices


def rank_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log probabilities by Zipf's law: the token of rank r is 1 / (r + 1) times as frequent as the first."""
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {token: -math.log(rank + 1) - total for token, rank in ranks.items()}


class PrefixCounter:
    """Counts tokens of distinct pre-tokens. ``scores`` must hold all 256 single bytes."""

    def __init__(self, scores: dict[bytes, float]):
        if any(bytes([b]) not in scores for b in range(256)):
            raise ValueError("the scores lack some of the 256 single bytes")
        # Every end of a token: its score if it is a token itself, None if only longer tokens end so.
        self.endings: dict[bytes, float | None] = {}
        for token in scores:
            for k in range(len(token)):
                self.endings.setdefault(token[k:], scores.get(token[k:]))

    def count(self, pretokens: list[bytes]) -> list[int]:
        """Tokens in the best split of each pre-token; of equally good splits the one with fewer tokens counts."""
        endings, missing = self.endings, object()
        children: dict[int, int] = {}
        scores, counts, terminals = [0.0], [0], []
        for token in pretokens:
            path = [0]
            for end, byte in enumerate(token, 1):
                edge = path[-1] << 8 | byte
                node = children.get(edge)
                if node is None:
                    best, fewest = -math.inf, 0
                    for start in range(end - 1, -1, -1):
                        piece = endings.get(token[start:end], missing)
                        if piece is missing:
                            break
                        if piece is None:
                            continue
                        score, n = scores[path[start]] + piece, counts[path[start]] + 1
                        if score > best or score == best and n < fewest:
                            best, fewest = score, n
                    node = children[edge] = len(scores)
                    scores.append(best)
                    counts.append(fewest)
                path.append(node)
            terminals.append(counts[path[-1]])
        return terminals


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scores: dict[bytes, float] | None = None, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every text; one row (``id_col``, ``n_tokens``) for each row of ``docs``.

    ``scores`` gives the unigram model as log probabilities by token bytes; without
    it they follow from the order of a rank file (``ranks_path``, opened by the
    driver). Null and empty texts have 0 tokens. Other columns are left out.
    """
    counter = docs.sparkSession.sparkContext.broadcast(scores or rank_scores(read_ranks(rank_file(ranks_path))))
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PrefixCounter(counter.value)
        cache = PretokenCache(lambda tokens: model.count([t.encode() for t in tokens]), sum, limit=50_000)
        for batch in batches:
            for lo, hi, _, _ in text_slices(batch.column("text")):
                rows = batch.slice(lo, hi - lo)
                found = list(cache.values(value.as_py() or "" for value in rows.column("text")))
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(found, pa.int64())], ["id", "n_tokens"])

    return source.mapInArrow(count, f"id {source.schema['id'].dataType.simpleString()}, n_tokens long").withColumnRenamed("id", id_col)
