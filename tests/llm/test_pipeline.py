import os
import random

import pytest

import corpus_pipeline
from pregao.llm import lines, mixing, near_duplicates, quality

STAGES = [quality.keep_good, lines.drop_repeated_lines, near_duplicates.drop_near_duplicates, mixing.mixed_documents]


def prose(rng, n_lines=12):
    vocabulary = ["the", "of", "and", "to", "in", "is", *("".join(rng.choice("aeioustrnlm") for _ in range(rng.randint(3, 9))) for _ in range(300))]
    return [" ".join(rng.choice(vocabulary[: 6 if rng.random() < 0.35 else None]) for _ in range(14)) + "." for _ in range(n_lines)]


def near_copy(rng, text, changes):
    copy = [line.split(" ") for line in text]
    for _ in range(changes):
        line = rng.choice(copy)
        line[rng.randrange(len(line))] = "changed"
    return [" ".join(line) for line in copy]


@pytest.fixture(scope="module")
def planted():
    """Made-up documents, and near copies of some with up to six words changed."""
    rng = random.Random(12)
    originals = [prose(rng) for _ in range(60)]
    copies = [near_copy(rng, originals[i % 20], i % 7) for i in range(60)]
    return [(i, "\n".join(x), "en", f"s{i % 3}", 0) for i, x in enumerate(originals + copies)]


def test_no_planted_copy_reaches_the_tokens(spark, planted, tmp_path):
    docs = spark.createDataFrame(planted, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in got}
    assert kept <= set(range(60)) and len(kept) > 40
    assert all(r.n_tokens == len(r.tokens) > 50 for r in got)


@pytest.mark.parametrize("stage", STAGES, ids=lambda s: s.__name__)
def test_stages_keep_columns_of_any_name(spark, planted, stage):
    names = ["_row", "row", "doc", "a.b", "slot", "left"]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame([(*r, *(f"{n}-{r[0]}" for n in names)) for r in planted[:70]], schema)
    out = stage(docs)
    assert out.columns == docs.columns
    rows = out.collect()
    assert rows and all(r[n] == f"{n}-{r.doc_id}" for r in rows for n in names)
    assert stage(docs.limit(0)).collect() == []
