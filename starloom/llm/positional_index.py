"""A positional inverted index over a corpus, with phrase and proximity search."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.errors import ConfigurationError
from starloom.llm.columns import ascii_lower, broadcast_if_small, document_key
from starloom.operators.joins import lookup
from starloom.runtime.scratch import materialize

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD = r"[\p{Alnum}\P{ASCII}]+"
# When estimating broadcast size, this many bytes of a term count as one extra narrow row.
_TERM_BYTES_PER_ROW = 16
# The document key is stored as flat columns, which scan much faster than a struct.
_DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")
_MATCH_COLUMNS = ("document", "phrase", "start", "length")


def extract_terms(text: Column) -> Column:
    """Tokenize text into index terms, lowercasing ASCII letters only."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(_WORD), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted `postings` (document key, position, term) and their `lexicon` (term, frequency).

    Postings keep the partitioning of the documents, so building them needs no shuffle and the
    posting list of the most frequent term is spread across all files.
    """

    postings: DataFrame
    lexicon: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Build the index in a new directory at `path`, or in application-scoped scratch storage."""

        def persist_table(df: DataFrame, name: str) -> DataFrame:
            if path is None:
                return materialize(df, compression="zstd")
            df.write.parquet(f"{path}/{name}", compression="zstd")
            return df.sparkSession.read.parquet(f"{path}/{name}")

        words = F.posexplode(F.regexp_extract_all("text", F.lit(_WORD), 0))
        keyed_docs = docs.select(
            *(document_key()[name].alias(name) for name in _DOCUMENT_KEY_COLUMNS),
            "text",
        )
        postings = keyed_docs.select(
            *_DOCUMENT_KEY_COLUMNS, words.alias("position", "term")
        )
        postings = persist_table(
            postings.withColumn("term", ascii_lower(F.col("term"))), "postings"
        )
        lexicon = postings.groupBy("term").agg(F.count("*").alias("frequency"))
        return cls(postings, persist_table(lexicon, "lexicon"))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index from `path`."""
        return cls(
            spark.read.parquet(f"{path}/postings"),
            spark.read.parquet(f"{path}/lexicon"),
        )

    def word_counts(self) -> DataFrame:
        """Return `n_words` for each `document` with at least one word."""
        n_words = (F.max("position") + 1).cast("long").alias("n_words")
        return _with_document_key(
            self.postings.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(n_words)
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of `phrases`, a table with a unique `phrase` id and a `terms` array.

        The rarest term of a phrase generates candidate matches. These are intersected with the
        posting list of the second rarest term, shifted by its offset in the phrase, and the few
        remaining candidates with the posting lists of all other terms. A term may be up to `slop`
        words from its expected position relative to the rarest term.

        Returns `document`, `phrase`, `start`, `length` and `distance`, the largest displacement
        of any term (0 for an exact match). Empty phrases match nothing.
        """
        if slop < 0:
            raise ConfigurationError("slop must not be negative")
        ranked_terms = materialize(self._rank_terms(phrases))
        weighted_count = F.sum(
            1 + F.floor(F.octet_length("term") / _TERM_BYTES_PER_ROW)
        )
        size_estimate = ranked_terms.agg(weighted_count).first()[0] or 0
        rank = F.col("rank")
        postings = _with_document_key(self.postings)

        start = (F.col("position") - F.col("offset")).alias("start")
        candidates = postings.join(
            broadcast_if_small(ranked_terms.filter(rank == 1), size_estimate), "term"
        ).select("document", "phrase", start, "length", F.lit(0).alias("distance"))
        # A phrase with no term left for a step rechecks its last-ranked term, so it is not dropped.
        is_last = rank == F.col("length")
        second_terms = ranked_terms.filter(rank == F.least("length", F.lit(2)))
        is_remaining = (rank > 2) | is_last
        candidates = materialize(
            _intersect_postings(candidates, postings, second_terms, size_estimate, slop)
        )

        candidate_hashes = broadcast_if_small(
            materialize(candidates.select("document.text_hash").distinct())
        )
        pruned_postings = _with_document_key(
            self.postings.join(candidate_hashes, "text_hash", "left_semi")
        )
        return _intersect_postings(
            candidates,
            pruned_postings,
            ranked_terms.filter(is_remaining),
            size_estimate,
            slop,
        )

    def _rank_terms(self, phrases: DataFrame) -> DataFrame:
        """Rank each phrase's terms by ascending frequency, dropping phrases with an unknown term."""
        length = F.size("terms").alias("length")
        phrase_terms = phrases.select(
            "phrase", length, F.posexplode("terms").alias("offset", "term")
        )
        phrase_window = Window.partitionBy("phrase")
        return (
            lookup(phrase_terms, self.lexicon, "term", how="inner")
            .withColumn(
                "rank",
                F.row_number().over(phrase_window.orderBy("frequency", "offset")),
            )
            .withColumn("known", F.count("*").over(phrase_window))
            .filter("known = length")
            .drop("known", "frequency")
        )


def _with_document_key(df: DataFrame) -> DataFrame:
    return df.select(
        F.struct(*_DOCUMENT_KEY_COLUMNS).alias("document"),
        *df.drop(*_DOCUMENT_KEY_COLUMNS).columns,
    )


def _intersect_postings(
    candidates: DataFrame,
    postings: DataFrame,
    query_terms: DataFrame,
    size_estimate: int,
    slop: int,
) -> DataFrame:
    """Keep candidates whose `query_terms` all occur within `slop` of their expected positions."""
    vocabulary = broadcast_if_small(query_terms.select("term"), size_estimate)
    # Join on position buckets to avoid skew from very large, repetitive documents.
    bucket_width = 16 * slop + 1
    term_postings = postings.join(vocabulary, "term", "left_semi")
    term_postings = term_postings.withColumn(
        "stretch", F.floor(F.col("position") / bucket_width)
    )

    terms_with_counts = query_terms.select(
        "phrase",
        "offset",
        "term",
        F.count("*").over(Window.partitionBy("phrase")).alias("needed"),
    )
    expected_pos = F.col("start") + F.col("offset")
    buckets = F.sequence(
        F.floor((expected_pos - slop) / bucket_width),
        F.floor((expected_pos + slop) / bucket_width),
    )
    probes = candidates.join(
        broadcast_if_small(terms_with_counts, size_estimate), "phrase"
    )
    displacement = F.abs(F.col("position") - expected_pos)
    return (
        probes.withColumn("stretch", F.explode(buckets))
        .join(term_postings.hint("merge"), ["document", "stretch", "term"])
        .filter(displacement <= slop)
        .groupBy(*_MATCH_COLUMNS, "needed", "offset")
        .agg(F.min(F.greatest(displacement, "distance")).alias("distance"))
        .groupBy(*_MATCH_COLUMNS, "needed")
        .agg(F.max("distance").alias("distance"), F.count("*").alias("found"))
        .filter("found = needed")
        .select(*_MATCH_COLUMNS, "distance")
    )
