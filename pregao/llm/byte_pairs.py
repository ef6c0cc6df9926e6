"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Exactly one token can end the encoding of a byte string: the one that stays separate from the last
token of what precedes it. ``Prefixes`` stores that token for every prefix. The encoding is read
off backwards, more bytes can be appended without looking at what is there, and after an edit only
the prefixes near it are worked out again.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How text is split before encoding; no token crosses a split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Split parts whose tokens are remembered at a time, and the longest that is.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64


class Vocabulary:
    """The ranks of byte strings, and which tokens stay apart when they meet."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {token: piece for piece, token in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        self.known_apart: dict[tuple[int, int], bool] = {}
        self._whole: dict[int, bool] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Encode a short string by its definition: join the neighbours of lowest rank, leftmost first."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            best = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if best[0] == 1 << 60:
                break
            parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
        return [self.ranks[p] for p in parts]

    def whole(self, token: int) -> bool:
        """Whether a token's own bytes are encoded as that token."""
        known = self._whole.get(token)
        if known is None:
            known = self._whole[token] = self.merge(self.bytes_of[token]) == [token]
        return known

    def apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are also the encoding of their joined bytes.

        If they are, each is also the encoding of its own bytes.
        """
        known = self.known_apart.get((left, right))
        if known is None:
            if len(self.known_apart) >= REMEMBERED:
                self.known_apart.clear()
            known = self.known_apart[left, right] = self.merge(self.bytes_of[left] + self.bytes_of[right]) == [left, right]
        return known


class Prefixes:
    """The last token of every prefix of a byte string."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = [-1]
        self.append(data)

    def _last(self, end: int) -> int:
        v, data, last = self.vocabulary, self.data, self.last
        ranks, apart = v.ranks, v.known_apart
        for start in range(max(0, end - v.longest), end):
            piece = data[start:end]
            if piece in ranks:
                token = ranks[piece]
                if start == 0:
                    if v.whole(token):
                        return token
                    continue
                known = apart.get((last[start], token))
                if known or known is None and v.apart(last[start], token):
                    return token
        raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    def append(self, more: bytes) -> None:
        self.data += more
        for end in range(len(self.last), len(self.data) + 1):
            self.last.append(self._last(end))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in the place of ``data[start:end]``; returns how many prefixes were worked out.

        A last token depends on the prefixes and bytes at most one token length back, so once that
        many in a row are as before, so are all later ones.
        """
        old = self.last[end + 1 :]
        self.data = self.data[:start] + new + self.data[end:]
        del self.last[start + 1 :]
        same = 0
        for at in range(start + 1, len(self.data) + 1):
            self.last.append(self._last(at))
            after = at - start - len(new) - 1
            same = same + 1 if after >= 0 and old[after] == self.last[at] else 0
            if same > self.vocabulary.longest:
                self.last += old[after + 1 :]
                return at - start
        return len(self.data) - start

    def tokens(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.bytes_of[self.last[end]])
        return out[::-1]


class Encoder:
    """Encodes whole texts split by split, remembering the tokens of recent short splits."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.vocabulary = Vocabulary(ranks)
        self.split = regex.compile(split)
        self._known: dict[str, tuple[int, ...]] = {}

    def _piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode("utf-8")
        token = self.vocabulary.ranks.get(data)
        out = (token,) if token is not None else tuple(Prefixes(self.vocabulary, data).tokens())
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            self._known[piece] = out
        return out

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        known = self._known
        for match in self.split.finditer(text):
            piece = match[0]
            out += known.get(piece) or self._piece(piece)
        return out

    def decode(self, tokens: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, tokens))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with a base64 byte string and its rank in each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}


@lru_cache(maxsize=2)
def _encoder(lines: bytes) -> Encoder:
    return Encoder({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines.splitlines())})


def _mapped(docs: DataFrame, ranks_file: str, columns: dict[str, pa.DataType], schema: str, each) -> DataFrame:
    with open(ranks_file, "rb") as f:
        lines = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(lines)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows = [each(encoder, x.as_py() or "") for x in batch.column("text")]
                made = [pa.array(x, kind) for x, kind in zip(zip(*rows), columns.values())]
                kept = batch.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*kept.columns, *made], names=[*kept.schema.names, *columns])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, {schema}")


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """The token ids of each text: ``doc_id``, ``n_tokens`` and ``tokens``; null texts have none."""

    def each(encoder: Encoder, text: str) -> tuple:
        tokens = encoder.encode(text)
        return len(tokens), tokens

    return _mapped(docs, ranks_file, {"n_tokens": pa.int64(), "tokens": pa.list_(pa.int32())}, "n_tokens long, tokens array<int>", each)


def round_trip(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode each text, decode its tokens, and return digests of both.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row for each input row: ``doc_id``,
    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and ``decoded_sha256`` (of
    the decoded bytes). Null texts count as empty.
    """

    def each(encoder: Encoder, text: str) -> tuple:
        tokens = encoder.encode(text)
        return len(tokens), hashlib.sha256(",".join(map(str, tokens)).encode()).hexdigest(), hashlib.sha256(encoder.decode(tokens)).hexdigest()

    return _mapped(docs, ranks_file, {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}, "n_tokens long, ids_sha256 string, decoded_sha256 string", each)
