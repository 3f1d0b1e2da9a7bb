"""Split texts into pre-tokens and look up what was computed for each.

The split pattern never matches across a place where white space follows other
text, so a text can first be cut there, which plain string methods do fast, and
every distinct cut is split and computed only once per cache.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import regex

# The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space, as the split pattern's \s has it (Python's own \s also holds \x1c-\x1f).
_SPACES = "\t\n\x0b\x0c\r \x85\xa0                　"
_CUTS = re.compile(f"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")
_BOUNDARY = re.compile(f"[^{_SPACES}](?=[{_SPACES}])")
_BEFORE_SPACE = tuple(f"{c} " for c in _SPACES)


def rank_file(path: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file: ``path`` itself, or ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank from a rank file (base64 bytes and rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def pieces(text: str, size: int = 1 << 21) -> Iterator[str]:
    """Cut a very long text where no pre-token spans the cut; a single longer pre-token stays whole."""
    at = 0
    while len(text) - at > size and (m := _BOUNDARY.search(text, at + size)):
        yield text[at : m.end()]
        at = m.end()
    yield text[at:] if at else text


class PretokenCache:
    """Values of texts that are made of the values of their pre-tokens.

    ``compute`` maps a list of distinct pre-tokens to their values, ``combine``
    joins the values of consecutive pre-tokens (``sum`` or ``b"".join``). About
    ``limit`` distinct cuts are looked up at a time and twice as many are kept.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], combine: Callable, limit: int = 150_000):
        self.compute, self.combine, self.limit = compute, combine, limit
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.after_space: dict[str, object] = {}
        self.whole: dict[str, object] = {}

    def _cut(self, text: str) -> tuple[list[str], list[str]]:
        """(cuts as they are, cuts whose leading space is left out)."""
        if text[:1] == " " or text[-1:] == " " or any(pair in text for pair in _BEFORE_SPACE):
            return _CUTS.findall(text), []
        rest = text.split(" ")
        return [rest[0]], rest[1:]

    def values(self, texts: Iterable[str]) -> Iterator:
        """The combined value of each text, in order."""
        if len(self.after_space) + len(self.whole) > 2 * self.limit:
            self.after_space.clear()
            self.whole.clear()
        waiting: list[str] = []
        whole: set[str] = set()
        after: set[str] = set()
        for text in texts:
            waiting.append(text)
            for piece in pieces(text):
                a, b = self._cut(piece)
                whole.update(a)
                after.update(b)
            if len(whole) + len(after) > self.limit:
                yield from self._look_up(waiting, whole, after)
                waiting, whole, after = [], set(), set()
        yield from self._look_up(waiting, whole, after)

    def _look_up(self, texts: list[str], whole: set[str], after: set[str]) -> Iterator:
        new = list(whole - self.whole.keys())
        new_after = list(after - self.after_space.keys())
        # A word of letters only is one pre-token, together with its leading space.
        split = [[cut] if cut.isalpha() else self.pattern.findall(cut) for cut in new]
        split += [[f" {cut}"] if cut.isalpha() else self.pattern.findall(f" {cut}") for cut in new_after]
        distinct = list(set(chain.from_iterable(split)))
        known = dict(zip(distinct, self.compute(distinct), strict=True))
        found = [known[tokens[0]] if len(tokens) == 1 else self.combine([known[token] for token in tokens]) for tokens in split]
        self.whole.update(zip(new, found))
        self.after_space.update(zip(new_after, found[len(new) :]))
        for text in texts:
            parts = []
            for piece in pieces(text):
                a, b = self._cut(piece)
                parts += map(self.whole.__getitem__, a)
                parts += map(self.after_space.__getitem__, b)
            yield self.combine(parts)
