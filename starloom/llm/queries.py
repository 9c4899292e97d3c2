"""Predefined corpus jobs. Each takes a SparkSession and a directory of `<table>.parquet` inputs."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.chat import render_perspectives
from starloom.llm.decontamination import find_contamination
from starloom.llm.language import LanguageModel, identify_language
from starloom.llm.licenses import scan_licenses
from starloom.llm.near_duplicates import group_near_duplicates
from starloom.llm.piece_model import PieceModel
from starloom.llm.repeats import find_repeats
from starloom.llm.sharding import write_shards
from starloom.llm.tokenizing import encode
from starloom.runtime.scratch import new_scratch_path

NUM_SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sql_definition(job: str) -> str:
    """Return the DuckDB query that defines the leading columns of a job's result."""
    return (resources.files(__package__) / "sql" / f"{job}.sql").read_text(
        encoding="utf-8"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 24 shards of nearly equal byte size and return the assignments."""
    docs = read_table(spark, data_dir, "documents")
    return write_shards(docs, new_scratch_path(spark, "shards"), NUM_SHARDS).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and the positions of the three base license phrases.

    Base phrases are always reported, even when a more specific enclosing match takes precedence.
    """
    base_matches = F.filter(
        "detections", lambda detection: detection["kind"] == "phrase"
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        _format_labels(base_matches["label"]).alias("base_labels"),
        _format_labels(F.concat(base_matches["label"], "licenses")).alias("labels"),
        "score",
        _format_labels(F.col("licenses")).alias("resolved_labels"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the effect of removing repeated 200-byte substrings from each document."""
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with loss spans as JSON."""
    examples = render_perspectives(read_table(spark, data_dir, "conversations"))
    return examples.withColumn("loss_spans", F.to_json("loss_spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and run it on all of them."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predictions = identify_language(docs, LanguageModel.fit(docs.filter(~is_held_out)))
    held_out = is_held_out.alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "lang_share")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and then decode each document with the default SentencePiece model."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode(docs, PieceModel.load()).withColumn(
        "n_tokens", F.array_size("token_ids")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matched items."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
