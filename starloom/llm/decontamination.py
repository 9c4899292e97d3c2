"""Detect and remove training documents that overlap with a benchmark.

`items` has `item_id` and `text`. A window is an n-gram of `width` consecutive words from an item; a
shorter, non-empty item forms a single window. Null texts have no words. Rows with the same
`item_id` are treated as one item. Items with a null id are still matched, but are excluded from
item lists and item counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.errors import ConfigurationError
from starloom.llm.columns import (
    broadcast_if_small,
    document_key,
    unique_column_name,
    with_joined_columns,
)
from starloom.llm.positional_index import PositionalIndex, extract_terms
from starloom.operators.joins import lookup
from starloom.runtime.scratch import materialize_and_clean_up

WINDOW_WORDS = 10


def build_item_windows(items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return one row per window with its `item_id`, `terms` and `phrase` (a hash of the terms)."""
    if width < 1:
        raise ConfigurationError("a window needs at least one word")
    tokenized = items.select(
        "item_id", extract_terms(F.col("text")).alias("words")
    ).filter("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    windows = F.transform(starts, lambda start: F.slice("words", start, width))
    exploded = tokenized.select("item_id", F.explode(windows).alias("terms"))
    return exploded.withColumn("phrase", F.unhex(F.md5(F.array_join("terms", " "))))


def find_contamination(
    docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, slop: int = 2
) -> DataFrame:
    """Add benchmark contamination metrics to each document.

    `n_words` is the word count and `n_hit` is the number of words covered by exact window matches.
    `item_ids` lists the exactly matched items, sorted as strings, and `contaminated` flags any
    exact match. `n_near` counts additional approximate matches, whose words are displaced by up to
    `slop` positions. Rows with null or duplicate ids are each evaluated on their own text.
    """
    index = PositionalIndex.build(docs)
    windows = build_item_windows(items, width)
    matches = materialize_and_clean_up(
        index.search, windows.select("phrase", "terms").distinct(), slop
    )
    is_exact = F.col("distance") == 0

    hit_positions = F.when(
        is_exact, F.sequence("start", F.col("start") + F.col("length") - 1)
    )
    hit_counts = (
        matches.select(
            "document", "distance", F.explode_outer(hit_positions).alias("position")
        )
        .groupBy("document")
        .agg(
            F.count_distinct("position").alias("n_hit"),
            F.count_if(~is_exact).alias("n_near"),
        )
    )
    phrase_items = windows.select("phrase", F.col("item_id").cast("string")).distinct()
    matched_items = (
        lookup(
            matches.filter(is_exact).select("document", "phrase").distinct(),
            phrase_items,
            "phrase",
        )
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    doc_metrics = (
        index.word_counts()
        .join(hit_counts, "document", "left")
        .join(matched_items, "document", "left")
    )

    def build_columns(metrics: Column) -> dict[str, Column]:
        counts = {
            name: F.zeroifnull(metrics[name]) for name in ("n_words", "n_hit", "n_near")
        }
        item_ids = F.coalesce(metrics["item_ids"], F.array())
        return {**counts, "item_ids": item_ids, "contaminated": counts["n_hit"] > 0}

    return with_joined_columns(docs, document_key(), doc_metrics, build_columns)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents that match any window within `slop`. Rows with null text are kept."""
    phrases = build_item_windows(items, width).select("phrase", "terms").distinct()
    key_col = unique_column_name(docs, "document")
    contaminated_keys = materialize_and_clean_up(
        lambda: PositionalIndex.build(docs)
        .search(phrases, slop)
        .select("document")
        .distinct()
    ).toDF(key_col)
    return docs.join(
        broadcast_if_small(contaminated_keys),
        document_key() == F.col(key_col),
        "left_anti",
    )
