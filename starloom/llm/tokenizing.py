"""Encode a corpus as SentencePiece ids, and decode ids to text.

Texts are split into *words* wherever no piece can span two adjacent bytes, so encoding the words
independently gives the same result. Each distinct word is segmented by the lattice once. Documents
are shuffled in compressed blocks. Each block requests only its distinct words from the word
buckets, so even the most frequent word costs one request per block, and then assembles its
documents' token ids from the responses.
"""

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.arrays import (
    to_binary_array,
    flatten,
    hash_spans,
    to_list_array,
    lengths_to_offsets,
    serialize_table,
    release_memory,
    run_offsets,
    iter_text_blocks,
    deserialize_table,
)
from starloom.llm.columns import total_text_bytes, limit_arrow_batch_size
from starloom.llm.lattice import segment_words
from starloom.llm.piece_model import SPACE_MARK, PieceModel
from starloom.operators.columns import exact_column

BLOCK_BYTES = 16 << 20
# Lattice segmentation takes time quadratic in word length, so longer words use the native encoder.
MAX_LATTICE_WORD_LENGTH = 128
MAX_TASKS = 200_000

_TEXT_BYTES_PER_TASK = 8 << 20
_BUCKETS_PER_TASK = 8
# A block is deserialized one part at a time.
_PART_BYTES = 1 << 20
# Space marks in the text are replaced with spaces, so the mark is safe to use as a word delimiter.
_SEPARATOR = SPACE_MARK


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Replace `text` with `token_ids`, its SentencePiece encoding without BOS or EOS ids.

    `round_trips` indicates whether decoding reproduces the text. It does unless the text contains
    U+2581, which SentencePiece treats as a space. Null text yields null ids, empty text yields an
    empty array, and both round-trip. Each row is encoded independently, regardless of its id.
    """
    output_fields = StructType.fromDDL("token_ids array<int>, round_trips boolean")
    passthrough_cols = docs.drop("text", *output_fields.names).columns
    # Sorting makes a retried task pack the same blocks. Arrow functions need simple column names.
    aliased_cols = (
        exact_column(name).alias(f"c{i}") for i, name in enumerate(passthrough_cols)
    )
    sorted_docs = docs.sortWithinPartitions("doc_id", "text").select(
        *aliased_cols, "text"
    )
    limit_arrow_batch_size(docs)
    num_tasks = _task_count(docs)
    codec = _Codec(model, num_tasks * _BUCKETS_PER_TASK)

    pack_blocks = functools.partial(_pack_blocks, size=BLOCK_BYTES)
    blocks = sorted_docs.mapInArrow(pack_blocks, "block long, rows binary").repartition(
        num_tasks, "block"
    )
    requests = blocks.mapInArrow(
        _make_block_mapper(codec.ask), "bucket long, block long, words string"
    )
    requests = requests.repartition(num_tasks, "bucket").groupBy("bucket")
    words = requests.applyInArrow(_distinct_words, "bucket long, word string")
    lexicon = segment_words(words.repartition(num_tasks, "bucket"), model)
    responses = requests.cogroup(lexicon.groupBy("bucket")).applyInArrow(
        lambda bucket_requests, bucket_lexicon: codec.answer(
            bucket_requests, bucket_lexicon
        ),
        "block long, bucket long, ids binary, lengths binary",
    )
    sorted_responses = F.sort_array(
        F.collect_list(F.struct("bucket", "ids", "lengths"))
    ).alias("answers")
    block_responses = (
        responses.repartition(num_tasks, "block").groupBy("block").agg(sorted_responses)
    )
    encoded = blocks.join(block_responses.hint("merge"), "block", "left").mapInArrow(
        _make_block_mapper(codec.assemble),
        StructType([*sorted_docs.drop("text").schema, *output_fields]),
    )
    return encoded.toDF(*passthrough_cols, *output_fields.names)


def decode(token_ids: Column, model: PieceModel) -> Column:
    """Decode arrays of token ids to text; a null array yields null.

    BOS and EOS ids are dropped, null and unknown ids become the unknown piece, and invalid UTF-8
    bytes become U+FFFD.
    """
    codec = _Codec(model)

    def decode_batch(ids: pa.Array) -> pa.Array:
        texts = codec.decode(ids).to_pylist()
        decoded = pa.array(
            [text.decode(errors="replace") for text in texts], pa.string()
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    return F.arrow_udf(decode_batch, "string")(token_ids)


def _task_count(docs: DataFrame) -> int:
    """Return the lattice task count, scaled up for small corpora (more distinct words per byte)."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    tasks_by_size = math.ceil(total_text_bytes(docs) / _TEXT_BYTES_PER_TASK)
    return min(
        MAX_TASKS,
        max(2 * parallelism, tasks_by_size, min(3 * tasks_by_size, 8 * parallelism)),
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for block_index, rows in enumerate(iter_text_blocks(batches, size)):
        rechunked = pa.concat_tables(iter_text_blocks(rows.to_batches(), _PART_BYTES))
        yield pa.record_batch(
            {
                "block": [partition_id << 32 | block_index],
                "rows": [serialize_table(rechunked)],
            }
        )


def _make_block_mapper(
    process_block: Callable[[pa.StructScalar], Iterator[pa.RecordBatch]],
) -> Callable:
    def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                yield from process_block(block)
                release_memory()

    return map_blocks


def _distinct_words(requests: pa.Table) -> pa.Table:
    words = pc.list_flatten(pc.split_pattern(requests["words"], _SEPARATOR)).unique()
    words = words.filter(pc.less_equal(pc.utf8_length(words), MAX_LATTICE_WORD_LENGTH))
    return pa.table(
        {"bucket": pa.repeat(requests["bucket"][0], len(words)), "word": words}
    )


class _Codec:
    """Pre- and post-processing for the lattice, holding only the model state that tasks need."""

    # The annotation is quoted so that the model class is not serialized with the tasks.
    def __init__(self, model: "PieceModel", buckets: int = 1):
        self._buckets = buckets
        self._adds_space = model.adds_space
        self._surfaces = pa.array(model.surfaces())
        self._unknown_id = model.unknown_id()
        self._id_type = np.min_scalar_type(len(model.pieces))
        self._native_model = model.for_single_words()
        data, offsets = flatten(model.table["piece"])
        interior = np.setdiff1d(np.arange(len(data)), offsets, assume_unique=True)
        can_split = np.ones((256, 256), bool)
        can_split[data[interior - 1], data[interior]] = can_split[:, 0x80:0xC0] = False
        self._can_cut = can_split.ravel()

    def ask(self, block: pa.StructScalar) -> Iterator[pa.RecordBatch]:
        """Group a block's distinct words into one lookup request per bucket."""
        words = self._words_by_part(block).dictionary
        order, buckets = self._by_bucket(words)
        bucket_offsets = run_offsets(buckets)
        yield pa.record_batch(
            {
                "bucket": buckets[bucket_offsets[:-1]],
                "block": pa.repeat(block["block"], len(bucket_offsets) - 1),
                "words": pc.binary_join(
                    to_list_array(words.take(order), bucket_offsets), _SEPARATOR
                ),
            }
        )

    def answer(self, requests: pa.Table, lexicon: pa.Table) -> pa.Table:
        """Look up the token ids for each of a bucket's requests, preserving word order."""
        word_lists = pc.split_pattern(requests["words"].combine_chunks(), _SEPARATOR)
        words = word_lists.flatten()
        request_offsets = word_lists.offsets.to_numpy()
        known_words, encodings = (
            lexicon[name].combine_chunks() for name in ("word", "ids")
        )
        long_words = words.filter(
            pc.greater(pc.utf8_length(words), MAX_LATTICE_WORD_LENGTH)
        ).unique()
        if len(long_words):
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self._native_model
            )
            native_encodings = pa.array(
                processor.encode(long_words.to_pylist(), num_threads=1), encodings.type
            )
            known_words, encodings = map(
                pa.concat_arrays,
                ([known_words, long_words], [encodings, native_encodings]),
            )

        word_encodings = encodings.take(pc.index_in(words, known_words))
        offsets = word_encodings.offsets.to_numpy().astype(np.int64)
        ids = to_binary_array(
            word_encodings.flatten().to_numpy().astype(self._id_type),
            offsets[request_offsets],
        )
        lengths = to_binary_array(
            np.diff(offsets).astype(np.int32), request_offsets.astype(np.int64)
        )
        key_columns = requests.select(["block", "bucket"])
        return key_columns.append_column("ids", ids).append_column("lengths", lengths)

    def assemble(self, block: pa.StructScalar) -> Iterator[pa.RecordBatch]:
        """Assemble the token ids of a block's documents and check whether they round-trip."""
        requested = self._words_by_part(block)
        indices = np.argsort(self._by_bucket(requested.dictionary)[0])[
            requested.indices.to_numpy()
        ]
        responses = pc.list_flatten(pa.repeat(block["answers"], 1))
        encodings = to_list_array(
            flatten(responses.field("ids"), self._id_type)[0].astype(np.int32),
            lengths_to_offsets(flatten(responses.field("lengths"), np.int32)[0]),
        )
        release_memory()
        for part in deserialize_table(block["rows"]):
            words, doc_offsets = self._split(part["text"])
            part_indices, indices = np.split(indices, [len(words.dictionary)])
            word_encodings = encodings.take(part_indices).take(words.indices)
            ids = to_list_array(
                word_encodings.flatten(), word_encodings.offsets.to_numpy()[doc_offsets]
            )
            round_trips = pc.equal(
                self.decode(ids), part["text"].fill_null("").cast(pa.binary())
            )
            if part["text"].null_count:
                ids = pc.if_else(part["text"].is_valid(), ids, None)
            encoded = part.drop_columns("text").append_column("token_ids", ids)
            yield encoded.append_column("round_trips", round_trips)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Concatenate each list's piece bytes, stripping the leading space added by encoding."""
        flat_ids = ids.flatten().fill_null(self._unknown_id).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._surfaces))
        data, offsets = flatten(
            self._surfaces.take(np.where(in_vocab, flat_ids, self._unknown_id))
        )
        texts = to_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        if not self._adds_space:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )

    def _words_by_part(self, block: pa.StructScalar) -> pa.DictionaryArray:
        """Concatenate each part's distinct words, dictionary-encoded in first-occurrence order."""
        part_words = [
            self._split(part["text"])[0].dictionary
            for part in deserialize_table(block["rows"])
        ]
        return pa.concat_arrays(part_words).dictionary_encode()

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into words; return the flat word array and each text's offsets into it."""
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        data, offsets = flatten(texts)
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1] = self._can_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_word_start[offsets] = True
        starts = np.flatnonzero(is_word_start)
        words = to_binary_array(data, starts).view(pa.string())
        return words.dictionary_encode(), np.searchsorted(starts, offsets)

    def _by_bucket(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort words by hash bucket, and the sorted bucket ids."""
        data, offsets = flatten(words)
        hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
        buckets = (hashes % self._buckets).astype(np.int64)
        order = np.argsort(buckets, kind="stable")
        return order, buckets[order]
