"""Byte-level BPE by dynamic programming over prefixes.

Merging byte pairs by rank gives each byte string one encoding, and the encoding
of a prefix depends on nothing after it.  So every prefix has one valid last
token, and these are all that has to be stored: the encoding is read off
backwards.  A token can follow another if merging the bytes of both would never
join a piece of one with a piece of the other.

Because prefixes stay valid, text can be appended at any time, and after an edit
only the prefixes from there on are worked out again, until they agree with the
old ones.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.frames import id_of, key_of

#: Texts are split at these patterns first; each match is encoded on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of text that a worker remembers at least, and pairs of tokens that it remembers at most.
REMEMBERED = 250_000
PAIRS = 500_000


class Vocabulary:
    """Tokens by rank, as in a ``.tiktoken`` file: base64 bytes and rank in each line."""

    def __init__(self, file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines()) if token}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.pairs: dict[int, bool] = {}
        #: The two tokens whose merge makes a token: itself twice for single bytes, None if merging never makes it.
        self.halves = {rank: self._halves(rank) for rank in self.tokens}

    def _halves(self, token: int) -> tuple[int, int] | None:
        parts = [self.ranks[bytes([b])] for b in self.tokens[token]]
        if len(parts) == 1:
            return token, token
        while len(parts) > 2:
            joined = [self.ranks.get(self.tokens[a] + self.tokens[b], token) for a, b in zip(parts, parts[1:], strict=False)]
            least = min(joined)
            if least >= token:
                return None
            at = joined.index(least)
            parts[at : at + 2] = [least]
        return parts[0], parts[1]

    def can_follow(self, left: int, right: int) -> bool:
        """Whether the bytes of both tokens, put together, are encoded as just these two.

        It goes back in time from the finished tokens: the one made last falls
        into its halves, which shows the next earlier pair of neighbours at the
        border.  These would have merged if their rank came before the merges
        that consumed either of them; of equal ranks the left pair goes first.
        """
        if len(self.pairs) >= PAIRS:
            self.pairs.clear()
        self.pairs[left << 32 | right] = result = self.halves[right] is not None and self._stay_apart(left, right)
        return result

    def _stay_apart(self, left: int, right: int) -> bool:
        rank, tokens, halves = self.ranks.get, self.tokens, self.halves
        left_used = right_used = len(tokens)
        while True:
            joined = rank(tokens[left] + tokens[right])
            if joined is not None and joined < left_used and joined <= right_used:
                return False
            inner_left, inner_right = halves[left][1], halves[right][0]
            if inner_left != left and (left > right or inner_right == right):
                left_used, left = left, inner_left
            elif inner_right != right:
                right_used, right = right, inner_right
            else:
                return True


class Prefixes:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end."""
        self.data += more
        self._extend(len(self.data))

    def _extend(self, until: int) -> None:
        """Find the last tokens of the prefixes up to ``until`` bytes.

        Only one token is valid, so they may be tried in any order.  Most often it
        is the last token of the prefix before with one more byte, or that byte alone.
        """
        words, data, last = self.vocabulary, self.data, self.last
        rank, pair, longest, tokens = words.ranks.get, words.pairs.get, words.longest, words.tokens
        for end in range(len(last) + 1, until + 1):
            grown = end - 1 - len(tokens[last[-1]]) if last else 0
            for start in chain((grown, end - 1), range(end - longest if end > longest else 0, end)):
                token = rank(data[start:end])
                if token is None:
                    continue
                if start:
                    left = last[start - 1]
                    valid = pair(left << 32 | token)
                    if valid is None:
                        valid = words.can_follow(left, token)
                else:
                    valid = words.halves[token] is not None
                if valid:
                    last.append(token)
                    break
            else:
                raise ValueError(f"byte {data[end - 1]} is not in the vocabulary")

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of bytes start .. end; returns how many prefixes were worked out."""
        old, shift = self.last, start + len(new) - end
        self.data = self.data[:start] + new + self.data[end:]
        self.last = old[:start]
        agree = 0
        for place in range(start, len(self.data)):
            self._extend(place + 1)
            agree = agree + 1 if place >= start + len(new) and old[place - shift] == self.last[-1] else 0
            if agree >= self.vocabulary.longest:
                self.last += old[place - shift + 1 :]
                return place + 1 - start
        return len(self.data) - start

    def become(self, data: bytes) -> None:
        """Change to another byte string; prefixes in common stay as they are."""
        same = next((i for i, (a, b) in enumerate(zip(self.data, data, strict=False)) if a != b), min(len(self.data), len(data)))
        self.data, self.last = data, self.last[:same]
        self._extend(len(data))

    def tokens(self) -> list[int]:
        """The encoding of all bytes."""
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class Encoder:
    """Encodes texts piece by piece and remembers the pieces, as words come again and again.

    Token ids are kept as bytes of 32-bit numbers, which take little room and are put
    together at once.  When ``known`` is full it becomes ``older``, from where pieces
    are taken back when they come again; those that do not are forgotten with it.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def forget(self) -> None:
        """Free the memory of all pieces."""
        self.known, self.older = {}, {}

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces in order, so that each goes on from the prefix it shares with the one before."""
        walk = Prefixes(self.vocabulary)
        new = pieces - self.known.keys()
        for piece in new & self.older.keys():
            self.known[piece] = self.older[piece]
        for piece in sorted(new - self.older.keys()):
            data = piece.encode()
            whole = self.vocabulary.ranks.get(data)
            if whole is None:
                walk.become(data)
            self.known[piece] = array("i", walk.tokens() if whole is None else (whole,)).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        split = [self.split(t) for t in texts]
        if len(self.known) >= REMEMBERED:
            self.known, self.older = {}, self.known
        self.learn(set(chain.from_iterable(split)))
        ids = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids, pieces)), np.int32) for pieces in split]


@lru_cache(maxsize=2)
def _encoder(file: bytes) -> Encoder:
    """One encoder for all tasks of a worker."""
    return Encoder(Vocabulary(file))


def _with(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, name])


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def encode(docs: DataFrame, vocabulary: str | Path, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts: the id and ``tokens``, an array of token ids.

    ``vocabulary`` is the path of a ``.tiktoken`` file, read once where the job
    starts.  Null and empty texts have no tokens.  Rows are encoded on their own,
    so repeated rows and ids do no harm; other columns are ignored.
    """
    file = Path(vocabulary).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file)
        for batch in _parts(batches):
            found = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])])
            tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found)))
            yield _with(batch.select([0]), "tokens", tokens)
        # The worker goes on to other tasks, which may need the memory.
        encoder.forget()

    return docs.select(key_of(id_column).alias("key"), F.col(text_column).alias("text")).mapInArrow(run, "key long, tokens array<int>").select(
        id_of("key").alias(id_column), "tokens"
    )


def decode(encoded: DataFrame, vocabulary: str | Path) -> DataFrame:
    """Add ``decoded``, the bytes that ``tokens`` stand for; a null array gives none."""
    file = Path(vocabulary).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _encoder(file).vocabulary.tokens
        for batch in _parts(batches):
            ids = batch.column("tokens")
            parts = list(map(tokens.__getitem__, ids.flatten().to_numpy().tolist()))
            ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()).tolist()
            found = [b"".join(parts[start:end]) for start, end in zip([0, *ends], ends, strict=False)]
            yield _with(batch, "decoded", pa.array(found, pa.binary()))

    return encoded.mapInArrow(run, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in encoded.schema)}, decoded binary")
