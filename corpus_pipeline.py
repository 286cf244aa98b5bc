"""The corpus pipeline: from raw documents to token ids, one written table per stage."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm import decontaminate, language, near_duplicates, pieces, secrets
from feedkeeper.session import new_work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def beside_others(stage: Stage) -> Stage:
    """The stage with all further columns of its input under plain numbers, so that none clashes with what it computes."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = {name: f"other {i}" for i, name in enumerate(docs.columns) if name not in COLUMNS}
        result = stage(spark, docs.withColumnsRenamed(others), sf_dir)
        return result.withColumnsRenamed({number: name for name, number in others.items()})

    return run


@beside_others
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters and in no such language go."""
    judged = language.identify(docs, language.train(docs), docs.columns)
    return judged.where(~F.col("rejected")).select(docs.columns)


@beside_others
def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return near_duplicates.drop_copies(docs)


@beside_others
def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    found = decontaminate.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), docs.columns)
    return found.where(F.size("leaks") == 0).select(docs.columns)


@beside_others
def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with ``[secret]`` in place of every secret and ``n_chars`` to match."""
    scanned = secrets.scan(docs, secrets.train(docs), docs.columns)
    changed = F.size("found") > 0
    length = F.when(changed, F.length("clean")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return scanned.withColumns({"text": F.col("clean"), "n_chars": length}).select(docs.columns)


@beside_others
def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's ids, with digests that let a reader check them."""
    return pieces.encode_texts(docs, ["doc_id"])


#: Every stage but the last returns the columns of ``documents``.
STAGES: list[tuple[str, Stage]] = [
    ("language id", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("secrets", masked_secrets),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written as Parquet under the shared folder and read by the next."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
