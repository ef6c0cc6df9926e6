import random
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and long texts, repeated rows and keys, shared passages."""
    rng = random.Random(5)
    vocabulary = ["the", "of", "Ösen", "é", "a b", "日本", "x#1", "ring", "Sun", "moon", "tide", "salt"]

    def prose(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(n))

    shared = prose(40)
    rows = [(i, prose(rng.choice([1, 3, 12, 60, 200])), "en", f"s{i % 3}") for i in range(60)]
    rows += [(100 + i, prose(20) + shared + prose(20), "en", None) for i in range(5)]
    rows += [(200, None, None, None), (201, "", "de", "s1"), (202, " \n\t ", "de", "s1"), (203, prose(30000), "xx", "s2")]
    rows += [rows[7], (7, prose(50), "en", "s1"), (None, shared, "en", "s0"), (300, rows[9][1], "fr", "s0")]
    return rows


@pytest.fixture(scope="session")
def docs_frame(spark, odd_docs):
    """The documents as a table with an extra column named like a helper column."""
    rows = [(*r, len(r[1] or ""), "mine") for r in odd_docs]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string").repartition(3)
