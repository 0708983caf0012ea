import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickwise.llm import mixing


def corpus(spark):
    sizes = {"web": 400, "books": 60, "code": 25, None: 12}
    rows = [(i, s, 10 + i % 7) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return rows + [(9999, "empty", 0)], "doc_id bigint, source string, size int"


@pytest.mark.parametrize("block_tokens", [1_000_000, 200])
@pytest.mark.parametrize("limits", [{"max_repeats": 1.5}, {"entropy": 0.9, "max_repeats": None},
                                    {"max_repeats": None, "budget": 9000}])
def test_budgets_and_passes(spark, monkeypatch, block_tokens, limits):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", block_tokens)
    rows, schema = corpus(spark)
    got = mixing.mix_sources(spark.createDataFrame(rows, schema), F.col("size"), **limits).collect()
    size, source = {i: n for i, _, n in rows}, {i: s for i, s, _ in rows}
    totals, used, uses = Counter(), Counter(), defaultdict(list)
    for i, s, n in rows:
        totals[s] += n
    for r in got:
        assert source[r.id] == r.source
        used[r.source] += size[r.id]
        uses[r.id].append(r.epoch)
    assert uses.pop(9999) == [0]
    whole = sum(totals.values())
    budget = limits.get("budget", sum(used.values()))
    if "budget" not in limits:
        assert {i for i, _, n in rows if n} == set(uses)
    weights = {s: n / budget for s, n in used.items() if n}
    # Whole passes come first: no document is used twice more than another of its source.
    for s in totals:
        counts = [len(uses[i]) for i, x, n in rows if x == s and n]
        assert not counts or max(counts) - min(counts) <= 1
        assert all(sorted(e) == list(range(len(e))) for e in uses.values())
    assert abs(sum(used.values()) - budget) <= 5 * 17
    shares = {s: n / whole for s, n in totals.items() if n}
    slopes = [(math.log(weights["web"]) - math.log(weights[s])) / (math.log(shares["web"]) - math.log(shares[s]))
              for s in shares if s != "web"]
    assert max(slopes) - min(slopes) < 0.06
    if limits.get("max_repeats"):
        most = max(used[s] / totals[s] for s in shares)
        assert 1.4 < most < 1.5 + 17 / min(totals[s] for s in shares)
    if limits.get("entropy"):
        assert abs(-sum(w * math.log(w) for w in weights.values()) - 0.9) < 0.02


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, source string, size int")
    assert mixing.mix_sources(docs, F.col("size")).count() == 0


def test_small_sources_gain_weight(spark, tmp_path):
    source = F.when(F.col("id") < 950, 0).otherwise(F.col("id") % 19 + 1).cast("string")
    docs = spark.range(2850).select(F.col("id").alias("doc_id"), F.lit("four words of text").alias("text"),
                                    source.alias("source"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for rows in (mixing.source_mix(spark, str(tmp_path)), corpus_pipeline.mix(spark, docs, "")):
        used = Counter(r.source for r in rows.select("source").collect())
        assert used["0"] == 950 and abs(sum(used.values()) / 2850 - 3) < 0.02
