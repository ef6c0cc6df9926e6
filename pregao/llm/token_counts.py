"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A chunk may begin in the middle of a word, so its first tokens can differ from those of the whole
text. Neighbouring chunks are joined at a word boundary that both find in their overlap: splitting
into words depends only on where it stands and on what follows, so from a common boundary on the
later chunk is right, and up to it the earlier one is. The last word of the earlier chunk is never
used, since what follows it is missing. If an overlap has no common boundary it is widened, at
most to the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Characters of a chunk and of the overlap first tried.
CHUNK = 100_000
OVERLAP = 500
#: Characters at the end of a chunk that may hold part of a special token.
LONGEST_SPECIAL = 64
#: Texts encoded together.
BATCH = 64

LIMIT = 512


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's own core only
    t = Tokenizer.from_str(definition)
    t.no_truncation()
    t.no_padding()
    return t


def _boundaries(encoding, base: int) -> dict[int, int]:
    """Ends of words in the text, each with the number of tokens up to it; not the last word."""
    words, offsets = encoding.word_ids, encoding.offsets
    return {base + offsets[k][1]: k + 1 for k in range(len(words) - 1) if words[k] != words[k + 1]}


def count_huge(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a text, encoded chunk by chunk."""
    total, start = 0, 0
    left = tokenizer.encode(text[:chunk], add_special_tokens=False)
    begun, end, skipped = 0, chunk, 0
    while end < len(text):
        ends, width = _boundaries(left, begun), overlap
        while True:
            start = max(begun, end - width)
            right = tokenizer.encode(text[start : start + width + chunk], add_special_tokens=False)
            after = _boundaries(right, start)
            # Splitting goes from left to right, so where both chunks end a word they agree from there
            # on. Close to its end, the left one may have cut a special token in two.
            common = max((p for p in ends.keys() & after.keys() if ends[p] >= skipped and p <= end - LONGEST_SPECIAL and not text[p - 1].isspace()), default=None)
            if common is not None:
                total += ends[common] - skipped
                skipped = after[common]
                break
            if start == begun:  # no boundary anywhere: take both chunks as one
                width = 2 * (end - begun) - chunk  # twice as much each time, so that work stays in proportion
                right = tokenizer.encode(text[begun : begun + width + chunk], add_special_tokens=False)
                break
            width *= 4
        left, begun, end = right, start, start + width + chunk
    return total + len(left) - skipped


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of each text, by a tokenizer definition in JSON.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row for each input row: ``doc_id``,
    ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``. Begin and end tokens are not added;
    special tokens spelled out in a text count as one, as the tokenizer reads them by default.
    Null texts count as empty.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                texts = [x or "" for x in batch.column("text").to_pylist()]
                short = [x if len(x) <= CHUNK else "" for x in texts]
                counts = [len(e) for e in tokenizer.encode_batch_fast(short, add_special_tokens=False)]
                counts = [n if len(x) <= CHUNK else count_huge(tokenizer, x) for n, x in zip(counts, texts)]
                n_tokens = pa.array(counts, pa.int64())
                n_bytes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n_bytes, n_tokens, pc.greater(n_tokens, limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_tokens long, over_limit boolean")
