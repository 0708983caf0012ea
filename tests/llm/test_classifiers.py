import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.llm import quality, toxicity


@pytest.fixture
def tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    held = {i for i in labels if zlib.crc32(str(i).encode()) % 5 == 0}
    return root, labels, held


def rates(rows, labels, held, label):
    """(share of held-out label 1 predicted as 1, share of label 0 predicted as 1)"""
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    hits = {c: [r.predicted for r in rows if r.doc_id in held and labels[r.doc_id][label] == c] for c in (0, 1)}
    return np.mean(hits[1]), np.mean(hits[0])


def test_quality_on_held_out_documents(spark, tables):
    root, labels, held = tables
    good, poor = rates(quality.document_quality(spark, root).collect(), labels, held, "quality")
    assert good > 0.98 and poor < 0.05


def test_toxicity_on_held_out_documents(spark, tables):
    root, labels, held = tables
    toxic, clean = rates(toxicity.document_toxicity(spark, root).collect(), labels, held, "toxic")
    assert toxic >= 0.9 and clean < 0.01


def test_odd_rows_and_few_labels(spark):
    odd = [(1, None, 2.0), (2, "", 3.0), (3, "w " * 200_000, 0.0)]
    docs = spark.createDataFrame(odd, "doc_id bigint, text string, score double")
    labelled = spark.createDataFrame([("good words here", 1), ("bad!! bad!! bad!!", 0)], "text string, label int")
    for sample in (labelled, labelled.where(F.col("label") == 1), labelled.limit(0)):
        scored = [quality.score_quality(docs, quality.fit(sample)), toxicity.score_toxicity(docs, toxicity.fit(sample))]
        for rows in (s.collect() for s in scored):
            assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows)
            assert rows[0].score == rows[1].score


def test_poor_documents_made_of_ordinary_words(spark):
    # Made-up texts: prose and keyword lists with words of the same shapes and no repeats.
    rng = np.random.default_rng(3)
    prose = "the of and we they went home because it was late in that year when rain fell on our town".split()
    keywords = "cheap buy online best price deal shop sale free offer order now discount store brand click win".split()
    shared = "house water green people music paper river table light window".split()

    def text(own):
        return " ".join(rng.permutation([*rng.choice(own, 12, replace=False), *rng.choice(shared, 5, replace=False)]))
    rows = [(i, text(prose if i % 2 else keywords), i % 2) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = quality.fit(docs.where("doc_id < 400"))
    scored = quality.score_quality(docs.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.score >= 0.3) == r.label for r in scored]) > 0.98


def test_copies_of_a_voter_weigh_less_than_two_voters():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.2
    votes = (rng.random((4000, 3)) < np.where(truth, 0.5, 0.02)[:, None]).astype(float)
    clean = ~truth & (rng.random(4000) < 0.5)
    copied = np.concatenate((votes, votes[:, :1], votes[:, :1]), axis=1)
    of = lambda v, pattern: toxicity.label_model(v, clean, 0.2)[(v == pattern).all(axis=1)][0]
    assert of(votes, [0, 0, 0]) < 0.5 < of(votes, [1, 0, 0]) < of(copied, [1, 0, 0, 1, 1]) < of(votes, [1, 1, 0])
