"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Every stage takes all documents that its predecessor kept and returns those it keeps, with the columns
of ``documents``; the last returns token ids. ``run`` writes each result to the session's shared
folder and reads it again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.llm import decontamination, jaccard_join, sentencepiece_codec, surrogates, toxicity
from changelane.llm.queries import tokenizer_path
from changelane.session import new_work_dir
from changelane.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the labelled examples call toxic go."""
    scorer = toxicity.fit(docs, read_table(spark, folder, "labels"))
    return toxicity.score(docs, scorer).where(F.col("score") < toxicity.TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, the one with the least id stays."""
    classes = jaccard_join.similarity_classes(docs, words=5, percent=80)
    return docs.join(classes.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data in texts give way to surrogates."""
    return surrogates.replace_entities(docs, key="changelane").withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts become token ids."""
    return sentencepiece_codec.encode(docs, tokenizer_path()).select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "roundtrip", "parity")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` of ``folder``."""
    docs, work = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
