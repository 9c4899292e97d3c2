"""End-to-end tests that exercise every pipeline stage on a synthetic corpus."""

import random

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from starloom.llm.piece_model import PieceModel
from tests.llm.corpus import (
    assert_passed_through,
    with_conflicting_columns,
    random_words,
)
from tests.support.frames import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = "score", "digest", "document", "block"


def run_pipeline(spark, folder, rows, questions):
    with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), *CONFLICTING_COLUMNS
    ).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = create_df(spark, "item_id long, text string", enumerate(questions))
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_removes_each_defect_type_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(13)
    clean, duplicate, prefix, suffix, contaminated, question, null_id_text = (
        " ".join(random_words(rng, count))
        for count in (30_000, 200, 200, 200, 200, 12, 20)
    )
    passage = " ".join(random_words(rng, 60))
    texts = [
        clean,
        duplicate,
        duplicate,
        f"{duplicate} more",
        f"{prefix}.{passage}",
        f"{passage}!{suffix}",
    ]
    texts += [passage, f"{contaminated} {question}", "1234 5678", "", None]
    rows = [(doc_id, text, "xx", "web", None) for doc_id, text in enumerate(texts)]
    rows += [rows[1], (None, null_id_text, None, None, None)]

    encoded = run_pipeline(spark, tmp_path, rows, [question, None])

    processor = SentencePieceProcessor(model_proto=PieceModel.load().serialized)
    expected = {
        0: clean,
        1: duplicate,
        4: f"{prefix}.",
        5: f"!{suffix}",
        None: null_id_text,
    }
    assert len(encoded) == len(expected)
    assert {row.doc_id: processor.decode(row.token_ids) for row in encoded} == expected
    assert all(row.n_chars == len(expected[row.doc_id]) for row in encoded)
    assert_passed_through(encoded, *CONFLICTING_COLUMNS)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []) == []
