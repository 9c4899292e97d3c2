"""Filter, deduplicate, decontaminate and tokenize a corpus of raw documents.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus directory contains `documents.parquet` and `benchmark.parquet`. Each stage is
materialized to shared storage, so losing an executor never recomputes an earlier stage. All stages
except the last preserve their input columns, including extra ones. Empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.language import LanguageModel, filter_by_language
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.piece_model import PieceModel
from starloom.llm.queries import read_table
from starloom.llm.repeats import remove_repeats
from starloom.llm.tokenizing import encode
from starloom.runtime.scratch import materialize_and_clean_up
from starloom.runtime.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the corpus and drop documents that match no known language.

    Null texts and texts without letters are dropped. A null `lang` only excludes a row from training.
    """
    return filter_by_language(docs, LanguageModel.fit(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID per near-duplicate cluster, and all texts without words."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 200+ bytes, drop documents left empty and recompute `n_chars`."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs and token count; both are null for null text."""
    return encode(docs, PieceModel.load()).withColumn(
        "n_tokens", F.array_size("token_ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(stage, spark, docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
