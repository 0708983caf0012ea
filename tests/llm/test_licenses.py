import textwrap

from clickwise.llm import licenses


def test_finds_whole_and_changed_notices(spark):
    notices = licenses.NOTICES
    clean = "The license to act was given under version two of the plan, released with the work. " * 40
    rows = [
        (1, "é " * 500 + notices["MIT"] + ". " + clean), (2, clean), (3, None), (4, ""),
        (5, notices["GPL-3.0"].upper().replace("GENERAL ", "") + "\n" + notices["Apache-2.0"]),
        (6, clean + notices["BSD-3-Clause"].replace("source and binary", "source, object and binary").replace(" ", "\n")),
        (7, notices["MIT"] + " " + clean + notices["MIT"]), (8, notices["CC-BY-NC-4.0"] + "."),
        (9, notices["BSD-3-Clause"][:60]),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r.id, r.license, round(r.coverage, 2), r.start) for r in licenses.scan_licenses(docs).collect())
    assert [(i, n) for i, n, _, _ in got] == [
        (1, "MIT"), (5, "Apache-2.0"), (5, "GPL-3.0"), (6, "BSD-3-Clause"), (7, "MIT"), (7, "MIT"), (8, "CC-BY-NC-4.0")]
    assert got[0][2:] == (1.0, 1000) and 0.8 < got[2][2] < 1
    assert {r.end - r.start for r in licenses.scan_licenses(docs.where("doc_id = 7")).collect()} == {len(notices["MIT"])}


def names(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = [[] for _ in texts]
    for r in licenses.scan_licenses(docs).collect():
        found[r.id].append((r.license, r.coverage, r.start, r.end))
    return found


def test_related_notices_keep_their_names(spark):
    wanted = licenses.related_notices() + [
        ("CC-BY-4.0", "Licensed under CC BY 4.0"), ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 "
                                                                    "International License"),
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2.0"),
        (None, "Released under the BSD License"), (None, "Licensed under the Apache License, Version 1.1")]
    found = names(spark, [f"Some words before. {text}. And some after." for _, text in wanted])
    assert [[n for n, *_ in f] for f in found] == [[n] if n else [] for n, _ in wanted]


def test_whole_licence_texts(spark):
    texts = licenses.whole_texts()
    lines = ["é before\n" + "\n".join(textwrap.wrap(t, 72)) + "\nafter" for t in texts.values()]
    for name, line, found in zip(texts, lines, names(spark, lines)):
        assert [n for n, *_ in found] == [name]
        _, coverage, start, end = found[0]
        assert coverage > 0.99 and start < 15 and end > len(line) - 15
    # A made-up licence that differs from a known one in its kind (only its title, given twice, is a
    # known notice), a text twice, and one with changes.
    other = texts["CC-BY-SA-4.0"].replace("ShareAlike", "NonCommercial")
    changed = " ".join("changed" if i % 12 == 5 else w for i, w in enumerate(texts["MIT"].split()))
    found = names(spark, [other, texts["MIT"] + " And again: " + texts["MIT"], changed])
    assert [[n for n, *_ in f] for f in found] == [["CC-BY-NC-4.0"] * 2, ["MIT", "MIT"], ["MIT"]]
    assert all(end - start < 100 for _, _, start, end in found[0])
    assert 0.8 < found[2][0][1] < 1
