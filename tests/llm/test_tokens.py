import hashlib
import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from pregao.llm import byte_pairs, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS, DEFINITION = f"{FOLDER}/byte_bpe_multi_50k.tiktoken", f"{FOLDER}/byte_bpe_50k.json"
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(RANKS)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def random_texts(n):
    rng = random.Random(4)
    alphabets = ["ab", "the nd", "aeiou \n", "ßüöä xyz", "日本語 。", "0123456789 ,.", " \t\n\r  ", "'st're \"", "😀é́ ", "####    ==--"]
    return ["".join(rng.choice(rng.choice(alphabets[k : k + 3])) for _ in range(rng.choice([1, 5, 40, 400]))) for k in range(len(alphabets)) for _ in range(n)]


def test_encoding_agrees_with_the_library(ranks, library):
    encoder = byte_pairs.Encoder(ranks)
    for text in random_texts(60):
        tokens = encoder.encode(text)
        assert tokens == library.encode_ordinary(text), text
        assert encoder.decode(tokens) == text.encode()


def test_appends_and_edits_equal_a_new_encoding(ranks, library):
    vocabulary = byte_pairs.Vocabulary(ranks)
    rng = random.Random(1)
    table = byte_pairs.Prefixes(vocabulary, b"")
    for _ in range(40):
        table.append("".join(rng.choice("etaonrish") for _ in range(rng.randrange(60))).encode())
        assert table.tokens() == byte_pairs.Prefixes(vocabulary, table.data).tokens()
    worked_out = []
    for _ in range(40):
        start = rng.randrange(len(table.data))
        worked_out.append(table.replace(start, start + rng.randrange(4), rng.choice([b"", b"e", b"ing"])))
        assert table.last == byte_pairs.Prefixes(vocabulary, table.data).last
    assert min(worked_out) < len(table.data) / 2


def test_round_trip_of_a_table(docs_frame, odd_docs, library):
    got = {tuple(r) for r in byte_pairs.round_trip(docs_frame, RANKS).collect()}

    def digest(x):
        return hashlib.sha256(x).hexdigest()

    want = set()
    for doc_id, text, *_ in odd_docs:
        ids = library.encode_ordinary(text or "")
        want.add((doc_id, len(ids), digest(",".join(map(str, ids)).encode()), digest((text or "").encode())))
    assert got == want
    assert byte_pairs.encode_texts(docs_frame.where("text = ''"), RANKS).first()["tokens"] == []


def test_chunks_count_like_whole_texts():
    tokenizer = Tokenizer.from_file(DEFINITION)
    for text in [*random_texts(12), "a" * 3000, " " * 3000, "one <|endoftext|> two  <|endoftext|>" * 40, "x\n\n  y " * 300]:
        want = len(tokenizer.encode(text, add_special_tokens=False))
        for chunk, overlap in ((50, 5), (211, 30), (1000, 100)):
            assert token_counts.count_huge(tokenizer, text, chunk, overlap) == want, (text, chunk)


def test_counts_of_a_table(docs_frame, odd_docs, monkeypatch):
    tokenizer = Tokenizer.from_file(DEFINITION)
    got = sorted((tuple(r) for r in token_counts.count_tokens(docs_frame, DEFINITION).collect()), key=str)
    want = []
    for doc_id, text, *_ in odd_docs:
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        want.append((doc_id, len((text or "").encode()), n, n > 512))
    assert got == sorted(want, key=str)
