import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from clickwise.llm import mixing
from clickwise.session import cut_lineage


def test_every_stage_takes_effect(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, root).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        counts.append(docs.count())
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    start, good, single, cut, mixed, tokens = counts
    assert start > good > single == cut <= mixed <= 4 * cut and tokens == mixed
    # No source is so small that the limit of repeats binds: each gets the words of the largest.
    words = mixing.word_count(F.col("text"))
    before, after = (spark.read.parquet(str(tmp_path / n)).groupBy("source").agg(F.sum(words), F.max(words)).collect()
                     for n in "23")
    largest, longest = max(r[1] for r in before), max(r[2] for r in before)
    assert len(after) == len(before) and all(largest - 1 <= r[1] <= largest + longest for r in after)
    assert docs.where("size(token_ids) > 0").count() > 0.9 * tokens
    assert corpus_pipeline.run(spark, root).count() == tokens


def test_rows_with_missing_or_repeated_ids(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(6)]
    # Copies of the first text have the ids 5, none and 3; two different texts share the id 7.
    rows = [(5, texts[0]), (None, texts[0]), (3, texts[0]), (7, texts[1]), (7, texts[2]), (None, texts[3]),
            (None, texts[4]), (8, texts[5]), (8, texts[5])]
    docs = spark.createDataFrame([(i, t, "web") for i, t in rows], "doc_id bigint, text string, source string")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    wanted = [(3, texts[0]), (7, texts[1]), (7, texts[2]), (8, texts[5]), (None, texts[3]), (None, texts[4])]
    order = lambda found: sorted(found, key=str)
    assert order((r.doc_id, r.text) for r in single.collect()) == order(wanted)
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert order((r.doc_id, r.text) for r in mixed.collect()) == order(rows)


def test_missing_ids_and_clashing_columns(spark, tmp_path):
    passage = " ".join(f"shared{i}" for i in range(20))
    rows = [(None, f"{passage} first", "web", "a", 1), (None, f"{passage} second", "web", "b", 2),
            (4, f"own words only {passage}", "web", "c", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, kept string, position int")
    docs.write.parquet(str(tmp_path / "docs"))
    for given in (docs, spark.read.parquet(str(tmp_path / "docs"))):
        cut = corpus_pipeline.cut_repeated_passages(spark, given, "")
        found = {r.kept: r for r in cut.collect()}
        assert cut.columns == docs.columns and {k: r.position for k, r in found.items()} == {"a": 1, "b": 2, "c": 3}
        assert sorted(passage in r.text for r in found.values()) == [False, False, True]
        assert passage not in found["c"].text and found["c"].text.startswith("own words only")
        mixed = corpus_pipeline.mix(spark, given, "")
        assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))


def test_mix_is_written_in_its_random_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 50)
    docs = spark.range(600).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("some words of text "), "id").alias("text"),
        F.when(F.col("id") < 300, "web").otherwise("books").alias("source"))
    placed = []
    mix_documents = mixing.mix_documents

    def noted(*args, **options):
        placed.append(cut_lineage(mix_documents(*args, **options)))
        return placed[0]
    monkeypatch.setattr(mixing, "mix_documents", noted)
    corpus_pipeline.mix(spark, docs, "").write.parquet(str(tmp_path / "mix"))
    files = sorted((tmp_path / "mix").glob("*.parquet"))
    written = [i for f in files for i in pq.read_table(f)["doc_id"].to_pylist()]
    assert written == [r.doc.doc_id for r in placed[0].orderBy("position").collect()]
    assert written != sorted(written)
