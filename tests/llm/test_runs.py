import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickwise.llm import runs


def plain_runs(words, least):
    """Runs by comparing each word with the one a period later, for every period."""
    found, taken = [], set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if stop > start and length >= 2 * period and (start, length) not in taken:
                taken.add((start, length))
                if length >= least:
                    found.append((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapse(words, found):
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60))
def test_runs_of_number_sequences(values):
    found = runs.find_runs(np.array([v + 1 for v in values] + [0]))
    assert sorted(map(tuple, found.tolist()), key=lambda r: (r[0], r[2])) == plain_runs(values, 1)


def made_up_texts():
    rng = random.Random(11)
    texts = ["", None, " \n ", "a", "a " * 11, "a " * 12, "a b c d e f " * 2, "a b c d e f g " * 2, "é ü\x0bé  " * 9]
    for n in [5, 20, 60, 200, 700] * 12:
        words = [rng.choice("abcdef" if rng.random() < .5 else ["the", "of", "日本"]) for _ in range(n)]
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randrange(n), rng.randint(1, 30)
            words[at:at] = words[at:at + period] * rng.randint(1, 5)
        texts.append("\t".join(words) if n == 60 else "  ".join(words))
    return [*texts, "again and again " * 5000, *texts[20:25]]


def test_texts_in_batches():
    texts = made_up_texts()
    data, offsets = runs.byte_view(pa.array(texts, pa.string()))
    rows, _, _ = runs.runs_of_texts(data, offsets, 12)
    for i, text in enumerate(texts[:-6]):
        words = [w for w in (text or "").encode().split()]
        assert [tuple(r[1:]) for r in rows.tolist() if r[0] == i] == plain_runs(words, 12)


def test_collapsed_documents(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i // 2 if i else None, t, i) for i, t in enumerate(texts)], "doc_id int, text string, runs int")
    got = sorted((r.id if r.id is not None else -1, [tuple(x) for x in r.runs], r.collapsed)
                 for r in runs.collapse_runs(docs).collect())
    expected = []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        found = [(0, 15000, 3)] if len(words) == 15000 else plain_runs(words, 12)
        expected.append((i // 2 if i else -1, found, plain_collapse([w.decode() for w in words], found)))
    assert got == sorted(expected)
    assert runs.collapse_runs(docs.limit(0)).collect() == []
