import random

from pregao.llm import licenses


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_alignments_rise_and_agree():
    rng = random.Random(6)
    for _ in range(300):
        b = [f"w{rng.randrange(60)}" for _ in range(rng.randrange(40))]
        a = [w for w in b if rng.random() > 0.1]
        for _ in range(rng.randrange(5)):
            a.insert(rng.randrange(len(a) + 1), rng.choice(["x", "w1"]))
        pairs = licenses.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p < q and r < s for (p, r), (q, s) in zip(pairs, pairs[1:]))
        assert len(pairs) <= longest_common(a, b)
    words = [str(i) for i in range(50)]
    assert len(licenses.align(words[:20] + ["x"] * 9 + words[25:], words)) == 45


def test_notices_are_found_where_they_stand(spark):
    mit, apache = (licenses.NOTICES[k] for k in ("MIT", "Apache-2.0"))
    filler = "the sea and the moon of the tide under a night "
    texts = {
        1: mit[0],
        2: filler * 300 + "\n * ".join(apache[1].replace("file", "program").split(" ")) + filler * 300,
        3: filler + mit[0] + " " + mit[0] + " " + filler + apache[0],
        4: filler * 50 + "license the under released",
        5: "",
        6: None,
        7: "This work is licensed under the GNU General Public License, version 3.",
        8: "MIT is an institute; under the license of the sea it was released.",
    }
    rows = [(k, v, "x") for k, v in texts.items()] + [(1, mit[0], "y"), (None, mit[0], "y")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()
    assert len(got) == len(rows)
    names = {r.doc_id: [f.license for f in r.found] for r in got}
    assert names == {1: ["MIT"], 2: ["Apache-2.0"], 3: ["MIT", "MIT", "Apache-2.0"], 4: [], 5: [], 6: [], 7: ["GPL-3.0"], 8: [], None: ["MIT"]}
    long = next(r for r in got if r.doc_id == 2)
    assert long.license == "Apache-2.0" and 0.9 < long.coverage < 1 and long.found[0].start == 3300


def test_name_and_version_decide(spark):
    header = (
        "This {} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {} Public License as published by\n"
        " * the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    texts = {
        "Released under the GPL License.": ["GPL"],
        "Released under the GPL v2 License.": ["GPL-2.0"],
        "released under the license": [],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        "Licensed under CC BY-SA 3.0": ["CC-BY-SA-3.0"],
        "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "This work is licensed under the GNU General Public License v3.0": ["GPL-3.0"],
        "Released under the GPL License. Released under the MIT License.": ["GPL", "MIT"],
        header.format("program", "General", "2"): ["GPL-2.0"],
        header.format("program", "General", "3"): ["GPL-3.0"],
        header.format("library", "Lesser General", "2.1"): ["LGPL-2.1"],
        header.format("program", "Lesser General", "3"): ["LGPL-3.0"],
        header.format("program", "Affero General", "3"): ["AGPL-3.0"],
    }
    texts |= {text: [name] for name, known in licenses.NOTICES.items() for text in known}
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [f.license for f in r.found] for r in got} == dict(enumerate(texts.values()))


def test_no_documents(docs_frame):
    assert licenses.find_licenses(docs_frame.where("false")).collect() == []
