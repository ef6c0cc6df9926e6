import random

from pregao.llm import lines
from tests.llm.conftest import words


def distance(a, b):
    """Edit distance of two word lists."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def expected(rows):
    """Removed lines of each row, by comparing each line with all earlier ones."""
    far = 2**63 - 1
    every = []
    for doc_id, text, *_ in rows:
        every += [(far if doc_id is None else doc_id, text, i, words(x)) for i, x in enumerate((text or "").split("\n")) if words(x)]
    out = []
    for doc_id, text, *_ in rows:
        gone = []
        for i, x in enumerate((text or "").split("\n")):
            w = words(x)
            for d, t, j, v in every if w else ():
                if (d, j) < (far if doc_id is None else doc_id, i) and (v == w or min(len(v), len(w)) >= lines.MIN_WORDS and abs(len(v) - len(w)) <= 1 and distance(v, w) <= 1):
                    gone.append(i)
                    break
        out.append((doc_id, sum(bool(words(x)) for x in (text or "").split("\n")), gone))
    return sorted(out, key=str)


def made_up_documents():
    """Made-up documents whose lines repeat with one word replaced, added or missing."""
    rng = random.Random(8)
    bases = [[rng.choice("abcdefgh") for _ in range(n)] for n in (1, 3, 7, 8, 9, 10, 16, 40) for _ in range(3)]
    rows = []
    for doc in range(80):
        text = []
        for _ in range(rng.randrange(6)):
            line = list(rng.choice(bases))
            for _ in range(rng.randrange(3)):
                at = rng.randrange(len(line) + 1)
                line[at : at + rng.randrange(2)] = rng.choice([[], ["x"], ["a"]])
            text.append(" ".join(line))
        rows.append((doc, "\n".join(text)))
    return rows


def test_lines_one_word_apart_are_found(spark):
    rows = made_up_documents()
    got = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_lines, r.removed) for r in got), key=str) == expected(rows)
    assert all(r.n_removed == len(r.removed) for r in got)


def test_odd_documents(docs_frame, odd_docs):
    # Rows that share a document are ordered by their text's hash; leave that case to the next test.
    once = [r for i, r in enumerate(odd_docs) if r[0] not in {x[0] for x in odd_docs[:i]}]
    frame = docs_frame.sparkSession.createDataFrame([(*r, len(r[1] or ""), "mine") for r in once], docs_frame.schema)
    got = lines.repeated_lines(frame).collect()
    assert sorted(((r.doc_id, r.n_lines, r.removed) for r in got), key=str) == expected(once)


def test_documents_keep_their_other_lines(docs_frame, spark):
    assert lines.drop_repeated_lines(docs_frame).schema == docs_frame.schema
    docs = spark.createDataFrame([(2, "one\n\ntwo two"), (1, "one\nthree"), (3, "three \n one"), (4, None), (5, " ")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs, least_words=1, most_removed=100).collect()}
    assert got == {1: "one\nthree", 2: "\ntwo two", 4: None, 5: " "}


def test_copies_leave_no_fragments(spark):
    text = ["\n".join(f"{who} walks {n} miles to the old mill on day {n}" for n in range(12)) for who in ("Ann", "the red fox and her cub")]
    mostly, partly = text[0] + "\n" + " ".join(f"word{i}" for i in range(60)), text[1] + "\nAnn walks 3 miles to the old mill on day 3"
    docs = spark.createDataFrame([(1, text[0]), (2, text[0]), (3, mostly), (4, partly), (5, "a short text")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()} == {1: text[0], 4: text[1], 5: "a short text"}


def test_long_lines(spark):
    long = [f"w{i % 50}" for i in range(150)]
    without = [long[:at] + long[at + 1 :] for at in (0, 12, 13, 77, 149)]
    rows = [(k, " ".join(x)) for k, x in enumerate([long, *without, long[:70] + long[72:]])]
    got = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_lines, r.removed) for r in got), key=str) == expected(rows)


def test_no_documents(docs_frame):
    assert lines.repeated_lines(docs_frame.where("false")).collect() == []
