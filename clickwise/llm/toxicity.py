"""Toxic documents by weak supervision.

A lexicon of words and word beginnings that toxic texts use is mined from a bounded labelled
sample and dealt out to many voters, some with whole words and some with patterns. A
generative label model then estimates how accurate each voter is and how voters depend on each
other. The given labels take part as one more voter of known reliability, and those of clean
documents show how often the others hit by mistake. Every sampled document gets a posterior
label, and a linear classifier trained on those scores all documents by the words they contain.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.labelled import balanced_sample, held_out

#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 6000
#: Terms in the lexicon, at most, and the least strength of one as a share of the greatest.
LEXICON_TERMS = 400
LEAST_STRENGTH = 0.25
#: Log-odds that a given label adds to the votes of the lexicon.
LABEL_TRUST = 3.0
_VOTERS = 8
_PREFIXES = (3, 4, 5, 6, 7)
_KEPT_WORDS = 1 << 18
_EDGES = ".,;:!?\"'()[]{}«»¿¡…*_-"


def terms_of(word: str) -> list[str]:
    """A word in small letters without punctuation, and its beginnings as patterns."""
    word = word.lower().strip(_EDGES)
    return [word, *(word[:n] + "*" for n in _PREFIXES if len(word) > n)] if word else []


def _text_terms(text: str) -> set[str]:
    """The terms of all words. A beginning that several words share also counts with a second star:
    in languages that build words from common parts, one such word may be harmless."""
    found = Counter(t for w in set(text.split()) for t in terms_of(w))
    return found.keys() | {t + "*" for t, n in found.items() if n > 1 and t[-1] == "*"}


def mine_lexicon(texts: list[str], labels: np.ndarray) -> list[str]:
    """Terms that are clearly more frequent in documents with label 1, the clearest first.

    A term's strength is the difference of its two frequencies in standard errors. Terms with
    less than ``LEAST_STRENGTH`` of the greatest are left out, as copies of one text or chance
    reach that much. Only terms that several toxic documents have are counted in the others."""
    toxic_terms = Counter(t for text, y in zip(texts, labels) if y == 1 for t in _text_terms(text))
    often = {t: n for t, n in toxic_terms.items() if n >= 3}
    del toxic_terms
    clean_terms = Counter(t for text, y in zip(texts, labels) if y == 0 for t in _text_terms(text) if t in often)
    sizes = [max(1, int((labels == c).sum())) for c in (0, 1)]
    found = []
    for term, n in often.items():
        toxic, clean = (n + 0.5) / (sizes[1] + 1), (clean_terms[term] + 0.5) / (sizes[0] + 1)
        if toxic > 8 * clean:
            found.append(((toxic - clean) / math.sqrt(toxic / sizes[1] + clean / sizes[0]), term))
    least = max((z for z, _ in found), default=0) * LEAST_STRENGTH
    return [t for z, t in sorted(found, key=lambda f: (-f[0], f[1])) if z >= least][:LEXICON_TERMS]


def vote(terms: list[set[str]], lexicon: list[str]) -> np.ndarray:
    """1 where a voter's part of the lexicon has a word or pattern of the document, else 0.

    Words and each length of pattern have voters of their own, which share terms out in turn."""
    kinds = {t: (0 if not t.endswith("*") else len(t)) for t in lexicon}
    places = {k: i for i, k in enumerate(sorted(set(kinds.values())))}
    seen, voter = Counter(), {}
    for t in lexicon:
        voter[t] = places[kinds[t]] * _VOTERS + seen[kinds[t]] % _VOTERS
        seen[kinds[t]] += 1
    votes = np.zeros((len(terms), max(1, len(places)) * _VOTERS))
    for i, s in enumerate(terms):
        votes[i, [voter[t] for t in s if t in voter]] = 1
    return votes


def label_model(votes: np.ndarray, clean: np.ndarray, prior: float, toxic: np.ndarray | None = None,
                rounds: int = 30) -> np.ndarray:
    """Posterior of label 1 from the votes, by expectation maximisation.

    ``clean`` marks documents known to be clean; they anchor the voters' rates of false hits. With
    ``toxic``, which marks those known to be toxic, both kinds of label also vote themselves.
    Each voter has a vote rate per class, its accuracy. Voters that agree more often within the
    classes than these rates explain are correlated, and share their weight. A voter without a
    hit abstains."""
    known = 0 if toxic is None else LABEL_TRUST * (toxic.astype(float) - clean)
    posterior = np.where(votes.any(axis=1), 0.9, 0.1)
    false_hits = (votes[clean].sum(axis=0) + 0.1) / (clean.sum() + 1)
    for _ in range(rounds):
        classes = np.stack([1 - posterior, posterior])
        rates = np.stack([false_hits, (posterior @ votes + 0.1) / (posterior.sum() + 1)])
        inside = sum((votes - r).T @ ((votes - r) * w[:, None]) for r, w in zip(rates, classes)) / len(votes)
        spread = np.sqrt(np.maximum(np.diag(inside), 1e-6))
        shared = np.maximum(inside / spread / spread[:, None], 0)
        np.fill_diagonal(shared, 1)
        weight = 1 / shared.sum(axis=1)
        logit = math.log(prior / (1 - prior)) + known + votes @ (weight * np.log(rates[1] / rates[0]))
        new = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        if np.abs(new - posterior).max() < 1e-6:
            break
        posterior = new
    return posterior


def train_linear(terms: list[set[str]], targets: np.ndarray, lexicon: list[str],
                 rounds: int = 15) -> tuple[dict[str, float], float]:
    """Ridge logistic regression of soft labels on the lexicon's terms, by Newton's method."""
    column = {t: i for i, t in enumerate(lexicon)}
    x = np.zeros((len(terms), len(lexicon) + 1))
    x[:, -1] = 1
    for i, s in enumerate(terms):
        x[i, [column[t] for t in s if t in column]] = 1
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], 0.05)
    ridge[-1] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - targets) + ridge * weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        weights -= np.linalg.solve(curve, slope)
    return dict(zip(lexicon, weights[:-1].tolist())), float(weights[-1])


class ToxicityModel:
    """Weights of words and patterns; a document adds up those it contains, each once."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = {t: w for t, w in weights.items() if w}, bias
        self._known: dict[str, tuple[str, ...]] = {}

    def __getstate__(self):
        return self.__dict__ | {"_known": {}}

    def score(self, text: str | None) -> float:
        once, twice, known = set(), set(), self._known
        for word in set((text or "").split()):
            terms = known.get(word)
            if terms is None:
                terms = tuple(t for t in terms_of(word)
                              if t in self.weights or t[-1] == "*" and t + "*" in self.weights)
                if len(known) < _KEPT_WORDS:
                    known[word] = terms
            if terms:
                twice.update(once.intersection(terms))
                once.update(terms)
        hits = once.union(t + "*" for t in twice if t[-1] == "*")
        total = self.bias + math.fsum(self.weights.get(t, 0.0) for t in hits)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def fit_texts(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    # Copies of a text say nothing new.
    first = dict(zip(texts, labels.tolist()))
    texts, labels = list(first), np.array(list(first.values()), np.int64)
    lexicon = mine_lexicon(texts, labels)
    if not lexicon:
        return ToxicityModel({}, -3.0)
    terms = [_text_terms(t).intersection(lexicon) for t in texts]
    prior = min(0.2, max(0.05, float(labels.mean())))
    posterior = label_model(vote(terms, lexicon), labels == 0, prior, labels == 1)
    return ToxicityModel(*train_linear(terms, posterior, lexicon))


def fit(labelled: DataFrame) -> ToxicityModel:
    """Fit on a bounded frame of (text, label). Only the distinct words of each text reach the driver."""
    words = F.concat_ws(" ", F.array_sort(F.array_distinct(F.split("text", r"\s+"))))
    rows = sorted((r.text, r.label) for r in labelled.select(words.alias("text"), "label").toLocalIterator())
    return fit_texts([t for t, _ in rows], np.array([y for _, y in rows], np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``score``, the likelihood of being toxic from 0 to 1. Null and
    empty texts get the score of a text without any hit. A column named score is replaced."""
    docs = docs.drop("score")
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)
    names = [*docs.columns, "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(t.as_py()) for t in batch.column(at)], pa.float64())
            yield pa.record_batch([*batch.columns, scores], names)
    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity score; those of 0.5 or more count as toxic."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = fit(balanced_sample(docs, labels, "toxic", SAMPLE_ROWS))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
