"""From raw documents to a tokenised training mix.

Each stage works on all documents that the one before it kept, and its decisions take effect.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import bpe, mixing, quality, repeats, simhash
from clickwise.session import cut_lineage, run_output_dir


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with a unique ``_row``, as ids may be missing or repeated. They are stored, so that
    every later read finds the same keys."""
    return cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))


def _row_places(docs: DataFrame) -> tuple[DataFrame, Column]:
    """A hash of each row's place in the files that hold it, which every read finds again. Documents
    that don't come straight from files are stored first. The id of the job that wrote a file is part of
    its name; without it, a new run over the same rows draws the same mix."""
    job = r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    place = F.xxhash64(F.regexp_replace("_metadata.file_name", job, ""), "_metadata.row_index")
    try:
        docs.select(place)
    except AnalysisException:
        return _with_row_keys(docs), F.xxhash64("_row")
    return docs, place


def _set_apart(docs: DataFrame, *used: str) -> DataFrame:
    """The documents with other names for all columns but ``used``, so that nothing a stage adds
    replaces them."""
    return docs.withColumnsRenamed({c: f"_doc_{c}" for c in docs.columns if c not in used})


def _original(docs: DataFrame, *used: str) -> list[Column]:
    return [F.col(f"`{c}`" if c in used else f"`_doc_{c}`").alias(c) for c in docs.columns]


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = quality.score_quality(_set_apart(docs, "text"), quality.fitted_on(spark, sf_dir))
    return scored.where(F.col("score") >= 0.3).select(*_original(docs, "text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group whose SimHash fingerprints are within two bits.
    One without an id stays only if no other of its group has one."""
    keyed = _with_row_keys(docs)
    groups = simhash.near_duplicates(keyed, id_col="_row", shingle_words=3, distance=2)
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    first = (groups.select(F.col("id").alias("_row"), "component").join(keyed.select("_row", "doc_id"), "_row")
             .groupBy("component").agg(F.min(rank)["_row"].alias("_row")))
    return keyed.join(first, "_row", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts without passages of 50 bytes or more that an earlier document has. Those without an
    id come before all others, each as a document of its own."""
    placed, place = _row_places(docs)
    no_id = F.lit(-(1 << 63)) + F.shiftrightunsigned(place, 2)
    apart = _set_apart(placed.withColumn("_order", F.coalesce(F.col("doc_id").cast("bigint"), no_id)), "text", "_order")
    text = F.col("kept").cast("string")
    return (repeats.remove_repeats(apart, id_col="_order", whole_characters=True)
            .withColumns({"text": text, "_doc_n_chars": F.length(text).cast("bigint")})
            .select(*_original(docs, "text")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, those of small sources up to four times on average, in the order of the mix:
    the files follow each other by position, and so do the rows of each."""
    placed, place = _row_places(docs)
    used = mixing.mix_documents(placed, mixing.word_count(F.col("text")), place, F.col("source"))
    return (used.select("doc", "position").repartitionByRange("position").sortWithinPartitions("position")
            .select(*[F.col("doc")[c].alias(c) for c in docs.columns]))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the texts."""
    return bpe.encode_documents(docs, bpe.byte_bpe_vocabulary())


STAGES = [
    ("quality classifier", drop_poor_text),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; each one's result is written and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
