"""Byte-level BPE encoding and decoding with a rank queue.

All pre-tokens of a batch lie in one linked list of symbols with breaks between
them. A queue holds, for every merge rank, the list positions where that merge is
possible; a two-level bitmap over the ranks finds the next one by its lowest set
bit. All positions of a rank are merged together, the new neighbours enter the
queue, and entries that an earlier merge has overtaken are skipped when their rank
comes up. The time depends on the number of symbols, not on the length of a
pre-token, so one pre-token of a million bytes is as cheap as many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storeledger.llm.pretokens import PretokenCache, rank_file, read_ranks
from storeledger.llm.text import text_slices

_BITS = 256


class RankQueue:
    """Positions by merge rank; ``pop`` returns the lowest rank that has any."""

    def __init__(self, n_ranks: int):
        self.low = [0] * (n_ranks // _BITS + 1)
        self.high = 0
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ranks)]):
            rank = int(ranks[lo])
            if rank in self.buckets:
                self.buckets[rank].append(positions[lo:hi])
            else:
                self.buckets[rank] = [positions[lo:hi]]
                self.low[rank // _BITS] |= 1 << rank % _BITS
                self.high |= 1 << rank // _BITS

    def pop(self) -> tuple[int, np.ndarray]:
        word = (self.high & -self.high).bit_length() - 1
        bits = self.low[word]
        rank = word * _BITS + (bits & -bits).bit_length() - 1
        self.low[word] = bits & (bits - 1)
        if not self.low[word]:
            self.high ^= 1 << word
        found = self.buckets.pop(rank)
        return rank, found[0] if len(found) == 1 else np.unique(np.concatenate(found))


class ByteBpe:
    """A byte-level BPE vocabulary, given as token bytes by rank."""

    def __init__(self, ranks: dict[bytes, int]):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the ranks lack {len(missing)} of the 256 single bytes")
        self.size = max(ranks.values()) + 1
        self.lengths = np.zeros(self.size, dtype=np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), dtype=np.uint8)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = sorted(
            (ranks[token[:k]] * self.size + ranks[token[k:]], rank)
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        )
        self.pairs = np.array([p for p, _ in pairs] + [np.iinfo(np.int64).max], dtype=np.int64)
        self.merged = np.array([r for _, r in pairs] + [-1], dtype=np.int32)
        self.byte_pairs = self._rank(self.of_byte[:, None], self.of_byte[None, :])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of two tokens, -1 where there is none."""
        keys = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def encode(self, pretokens: list[bytes]) -> list[bytes]:
        """Ids of each pre-token by itself, as little-endian unsigned 32-bit integers."""
        data = np.frombuffer(b"".join(pretokens), dtype=np.uint8)
        n = len(data)
        ends = np.cumsum(np.fromiter(map(len, pretokens), dtype=np.int64, count=len(pretokens)))
        if not n:
            return [b"" for _ in pretokens]
        # Position n is the break between pre-tokens: its symbol merges with nothing.
        symbol = np.append(self.of_byte[data], np.int32(-1))
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends[ends > 0] - 1] = n
        before[np.append(0, ends[ends < n])] = n
        current = np.full(n + 1, -1, dtype=np.int32)
        linked = np.flatnonzero(after[:n] < n)
        current[linked] = self.byte_pairs[data[linked], data[linked + 1]]
        queue = RankQueue(self.size)
        linked = linked[current[linked] >= 0]
        if len(linked):
            queue.push(current[linked], linked)
        while queue.high:
            rank, at = queue.pop()
            at = at[current[at] == rank]
            if len(at) > 1:
                # Of overlapping pairs, as in "aaa", every second one goes, from the left.
                chained = np.append(False, after[at[:-1]] == at[1:])
                if chained.any():
                    place = np.arange(len(at))
                    at = at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
            if not len(at):
                continue
            right = after[at]
            beyond = after[right]
            symbol[at] = rank
            symbol[right] = -1
            current[right] = -1
            after[at] = beyond
            before[beyond] = at
            changed = np.concatenate([at, before[at]])
            changed = changed[changed < n]
            current[changed] = -1
            changed = changed[after[changed] < n]
            ranks = self._rank(symbol[changed], symbol[after[changed]])
            current[changed] = ranks
            possible = ranks >= 0
            if possible.any():
                queue.push(ranks[possible], changed[possible])
        kept = symbol[:n] >= 0
        ids = symbol[:n][kept].astype("<u4").tobytes()
        upto = np.append(0, 4 * np.cumsum(kept))[np.append(0, ends)].tolist()
        return [ids[lo:hi] for lo, hi in pairwise(upto)]

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids (as :meth:`encode` gives them) stand for."""
        ids = np.frombuffer(b"".join(texts), dtype="<u4")
        if len(ids) and ids.max() >= self.size:
            raise ValueError(f"id {ids.max()} is not in the vocabulary")
        lengths = self.lengths[ids]
        ends = np.append(0, np.cumsum(lengths))
        source = np.repeat(self.offsets[ids] - ends[:-1], lengths)
        source += np.arange(ends[-1])
        found = self.bytes[source].tobytes()
        bounds = ends[np.append(0, np.cumsum([len(x) // 4 for x in texts], dtype=np.int64))].tolist()
        return [found[lo:hi] for lo, hi in pairwise(bounds)]


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None, decode: bool = False) -> DataFrame:
    """Encode every text; one row for each row of ``docs``.

    Returns ``id_col``, ``n_tokens`` and ``token_ids`` (little-endian unsigned
    32-bit integers, one after another); with ``decode`` also ``decoded``, the bytes
    that the ids stand for. Other columns of ``docs`` are left out, so their names
    cannot clash. Null and empty texts have no tokens; repeated rows stay repeated.
    ``ranks_path`` is a rank file that the driver can open; tasks get its content.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(ByteBpe(read_ranks(rank_file(ranks_path))))
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary.value
        cache = PretokenCache(lambda tokens: bpe.encode([t.encode() for t in tokens]), b"".join)
        for batch in batches:
            # Slices of a few MB keep the arrays small; a very long text is a slice of its own.
            for lo, hi, _, _ in text_slices(batch.column("text")):
                rows = batch.slice(lo, hi - lo)
                ids = list(cache.values(value.as_py() or "" for value in rows.column("text")))
                columns = [rows.column("id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array(bpe.decode(ids), pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "token_ids", "decoded"][: len(columns)])

    out = source.mapInArrow(encode, f"id {id_type}, n_tokens long, token_ids binary" + ", decoded binary" * decode)
    return out.withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, id_col: str = "doc_id", ids_col: str = "token_ids", ranks_path: str | None = None) -> DataFrame:
    """The text of each row's ``token_ids``, as ``id_col`` and ``text``; bytes that are no UTF-8 become U+FFFD, null ids null."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(ByteBpe(read_ranks(rank_file(ranks_path))))
    source = encoded.select(encoded[id_col].alias("id"), encoded[ids_col].alias("token_ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("token_ids").to_pylist()
            found = vocabulary.value.decode([x or b"" for x in ids])
            texts = [None if x is None else text.decode(errors="replace") for x, text in zip(ids, found, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    return source.mapInArrow(decode, f"id {source.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)
