"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a byte string exactly one last token is right: the one that
byte-pair merging would leave at its end. Keeping these last tokens makes
encoding one pass from left to right. It also means that appended bytes only
extend the list, and that after an edit only the prefixes from there on change.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How a text is cut before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a worker remembers before it starts afresh.
REMEMBERED = 150_000
#: Bytes at the start of a piece whose last tokens are remembered for other pieces that start alike.
HEAD = 8
NEVER = 1 << 40


class PrefixEncoder:
    """Encodes byte strings with a rank table: lines of a base64 token and its rank, which is also its ID."""

    def __init__(self, table: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.endings = {token[i:] for token in self.ranks for i in range(len(token))}
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._left: dict[int, list] = {}
        self._right: dict[int, list] = {}
        self._apart: dict[int, bool] = {}
        self._heads: dict[bytes, list[int]] = {}

    def _merged_from(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        if token not in self._halves:
            text, found = self.tokens[token], None
            for cut in range(1, len(text)):
                a, b = self.ranks.get(text[:cut]), self.ranks.get(text[cut:])
                if a is not None and b is not None and self._stay_apart(a, b, token):
                    found = a, b
                    break
            self._halves[token] = found
        return self._halves[token]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int, int]]:
        """The tokens that stand at one edge while this one is merged: bytes, rank at which each appears and goes."""
        known = self._right if side else self._left
        if token not in known:
            edge, gone, part = [], NEVER, token
            while True:
                halves = self._merged_from(part)
                edge.append((self.tokens[part], part if halves else -1, gone))
                if not halves:
                    break
                gone, part = part, halves[side]
            known[token] = edge
        return known[token]

    def _stay_apart(self, a: int, b: int, before: int = NEVER) -> bool:
        """Whether merges ranked below ``before`` leave a boundary between two neighbouring tokens."""
        for left, left_from, left_to in self._edge(a, 1):
            for right, right_from, right_to in self._edge(b, 0):
                rank = self.ranks.get(left + right)
                if rank is not None:
                    at = max(rank, left_from, right_from)
                    if at < before and at < left_to and at <= right_to:
                        return False
        return True

    def extend(self, text: bytes, last: list[int]) -> list[int]:
        """Adds the last token of each further prefix of ``text`` to those already known, in place.

        ``last`` holds them for the first prefixes: empty for a new text, all of a
        text's for an append, or those up to the first changed byte for an edit.
        """
        ranks, endings, apart = self.ranks, self.endings, self._apart
        for end in range(len(last) + 1, len(text) + 1):
            begin = end - 1
            while begin >= 0 and (part := text[begin:end]) in endings:
                token = ranks.get(part)
                if token is not None:
                    if not begin:
                        last.append(token)
                        break
                    pair = last[begin - 1] << 32 | token
                    fits = apart.get(pair)
                    if fits is None:
                        if len(apart) >= REMEMBERED:
                            apart.clear()
                        fits = apart[pair] = self._stay_apart(last[begin - 1], token)
                    if fits:
                        last.append(token)
                        break
                begin -= 1
        return last

    def tokens_of(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes imply."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return out[::-1]

    def encode(self, text: bytes) -> list[int]:
        whole = self.ranks.get(text)
        if whole is not None:
            return [whole]
        head = text[:HEAD]
        known = self._heads.get(head)
        if known is None:
            known = self.extend(head, [])
            if len(self._heads) < REMEMBERED:
                self._heads[head] = known
        return self.tokens_of(self.extend(text, known.copy()))


class _Pieces(dict):
    """Encoded pieces of text as packed 32-bit IDs, filled as they are asked for."""

    def __init__(self, encoder: PrefixEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encoder.encode(piece.encode()), np.int32).tobytes()
        if len(self) < REMEMBERED:
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def _worker_pieces(table: bytes) -> _Pieces:
    return _Pieces(PrefixEncoder(table))


def encode(text: Column, table: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The token IDs of each whole text, without special tokens; none for null.

    ``table`` is the content of the rank file. Each match of ``pattern`` is encoded by itself.
    The column counts as non-deterministic only so that no plan encodes a text twice.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        pieces, cut = _worker_pieces(table), regex.compile(pattern).findall
        if len(pieces) >= REMEMBERED:
            pieces.clear()
        packed = [b"".join(map(pieces.__getitem__, cut(t.as_py() or ""))) for t in texts]
        ends = np.cumsum([0] + [len(p) // 4 for p in packed], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(packed), np.int32))

    return ids.asNondeterministic()(text)


def decode(ids: Column, table: bytes) -> Column:
    """The bytes that token IDs stand for; empty for null. An unknown ID is an error."""
    @F.arrow_udf("binary")
    def joined(lists: pa.Array) -> pa.Array:
        tokens = _worker_pieces(table).encoder.tokens
        known = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())
        lists = pc.fill_null(lists, []) if lists.null_count else lists
        ends = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(ends)]).astype(np.int32)
        parts = pa.ListArray.from_arrays(offsets, known.take(lists.flatten()))
        return pc.binary_join(parts, b"")

    return joined(ids)
