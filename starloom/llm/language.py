"""Identify languages with a recurrent network that classifies every byte of each text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.errors import ConfigurationError
from starloom.llm import gru
from starloom.llm.arrays import flatten, expand_ranges, release_memory
from starloom.llm.columns import (
    uniform,
    unique_column_name,
    limit_arrow_batch_size,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Texts are split into consecutive windows of at most this size, each run as a separate sequence.
WINDOW_BYTES = 256
INFERENCE_BATCH_SIZE = 1024

_LETTER = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred string, score double, lang_share double"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `languages` is in class order, and empty if fitted without labels."""

    languages: tuple[str, ...]
    network: gru.Network | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_documents: int = 8192,
        excerpt_chars: int = 512,
        units: int = 8,
        steps: int = 200,
    ) -> "LanguageModel":
        """Train on `text` and `lang`, ignoring rows with a null label or no letters.

        Training uses a stratified sample of up to `max_documents` documents, split equally across
        languages, taking `excerpt_chars` characters from a random offset in each. The result is
        deterministic for the same rows. Increase `units` (the hidden size per direction) and
        `steps` when training on dozens of languages.
        """
        labelled = docs.select("doc_id", "text", "lang").filter(
            F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
        )
        counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
        if len(counts) > MAX_LANGUAGES:
            raise ConfigurationError(
                f"lang has more than {MAX_LANGUAGES} different values"
            )
        if not counts:
            return cls((), None)

        count_by_language = F.map_from_arrays(
            F.lit(list(counts)), F.lit(list(counts.values()))
        )
        sample_rank = uniform("doc_id", "text") * count_by_language[F.col("lang")]
        max_offset = F.greatest(F.length("text") - excerpt_chars, F.lit(0))
        start = (uniform("text") * max_offset).cast("int") + 1
        sample = (
            labelled.select(
                sample_rank.alias("place"),
                "lang",
                F.substring("text", start, excerpt_chars),
            )
            .filter(F.col("place") < max_documents / len(counts))
            .orderBy("place")
            .take(max_documents)
        )
        excerpts: dict[str, list[str]] = {}
        for _, language, excerpt in sorted(sample, key=lambda row: row[1:]):
            excerpts.setdefault(language, []).append(excerpt)
        texts = ["\n".join([*parts, ""]).encode() for parts in excerpts.values()]
        return cls(tuple(excerpts), gru.train(texts, units, steps) if texts else None)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict languages by pooling per-byte probabilities. Null and empty texts get `und`."""
        data, offsets = flatten(texts)
        lengths = np.diff(offsets)
        # Column 0 is `und`, which argmax selects only when all other columns are zero.
        prob_sums, votes = np.zeros((2, len(texts), len(self.languages) + 1))
        text_indices, starts, sizes = _split_windows(offsets)
        for batch_start in range(
            0, len(text_indices) if self.network else 0, INFERENCE_BATCH_SIZE
        ):
            batch = slice(batch_start, batch_start + INFERENCE_BATCH_SIZE)
            window_bytes = data.take(
                starts[batch] + np.arange(sizes[batch_start])[:, None], mode="clip"
            )
            byte_probs = self.network.probabilities(window_bytes, sizes[batch])
            is_top_class = byte_probs >= np.maximum(
                byte_probs.max(axis=1, keepdims=True), 1e-9
            )
            np.add.at(prob_sums[:, 1:], text_indices[batch], byte_probs.sum(axis=0).T)
            np.add.at(
                votes[:, 1:],
                text_indices[batch],
                is_top_class.sum(axis=0, dtype=np.uint16).T,
            )

        best_class = prob_sums.argmax(axis=1)
        score, share = (
            np.minimum(
                totals[np.arange(len(texts)), best_class] / np.maximum(lengths, 1), 1
            )
            for totals in (prob_sums, votes)
        )
        labels = pa.array([UNDETERMINED, *self.languages]).take(best_class)
        return pa.StructArray.from_arrays(
            [labels, score, share], ["lang_pred", "score", "lang_share"]
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred`, its mean probability `score`, and `lang_share`.

    `lang_share` is the fraction of bytes assigned to that language; a low value indicates a
    mixed-language document. Predictions use the full text and no other columns. Texts that are null
    or have no letters get `und` with score and share 0, as do all texts if the model is untrained.
    Ties resolve to the language that sorts first.
    """
    limit_arrow_batch_size(docs)
    return with_struct_fields(docs, _predict_language(model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    wanted: tuple[str, ...] = (),
) -> DataFrame:
    """Keep documents whose predicted language is in `wanted` and scores at least `min_score`.

    Rows are returned unchanged. `wanted` defaults to all of the model's languages. An untrained
    model drops only texts with no letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER))
    limit_arrow_batch_size(docs)
    prediction_col = unique_column_name(docs, "language")
    is_wanted = F.col(prediction_col)["lang_pred"].isin(*(wanted or model.languages))
    scored = docs.withColumn(prediction_col, _predict_language(model))
    return scored.filter(
        is_wanted & (F.col(prediction_col)["score"] >= min_score)
    ).drop(prediction_col)


def _predict_language(model: LanguageModel) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        release_memory()
        return model.predict(texts)

    # Mark the UDF nondeterministic so Catalyst does not rerun it for every filter on its result.
    predict_udf = F.arrow_udf(predict, _PREDICTION_SCHEMA).asNondeterministic()
    return predict_udf(F.when(F.col("text").rlike(_LETTER), F.col("text")))


def _split_windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts evenly into windows. Return text indices, starts and sizes, longest first."""
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    window_indices = expand_ranges(np.zeros_like(counts), counts)
    starts, stops = (
        (window_indices + step) * lengths[text_indices] // counts[text_indices]
        for step in (0, 1)
    )
    order = np.argsort(starts - stops, kind="stable")
    return (
        text_indices[order],
        (offsets[text_indices] + starts)[order],
        (stops - starts)[order],
    )
