"""Plan and decode splits (pieces) of large CSV and Parquet files inside Spark tasks.

Splits use the same decoders as small files, so decoded values never depend on file size.
A Parquet split is a range of row groups. A CSV split is the header plus a range of whole records.
"""

import functools
import hashlib
import itertools
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.runtime.task_files import RandomAccessFile
from starloom.sources import decoders

_QUOTED = rb'(?<![^,\r\n])"(?:[^"]++|"")*+"|(?<=[^,\r\n])"'
_UP_TO_OPEN_QUOTE = re.compile(rb'(?:[^"]++|%b)*+' % _QUOTED)
_REST_OF_RECORD = re.compile(rb'(?:[^"\r\n]++|%b)*+[\r\n]' % _QUOTED)
_BEFORE_HEADER = re.compile(rb"(\xef\xbb\xbf)?[\r\n]*")
# Possible parser states at either end of a CSV byte range, and a prefix that produces each.
_BETWEEN_FIELDS, _IN_PLAIN_FIELD, _IN_QUOTES = range(3)
_QUOTE_STATE_PREFIXES = b",", b"x", b'"'
_INITIAL_READ_BYTES = 1 << 16


def make_row_mapper(
    func: Callable[[dict], Iterable[dict]],
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that emits one updated row per dict from `func(row)`."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row | updates for row in batch.to_pylist() for updates in func(row)]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    return map_batches


def plan(file: dict) -> Iterator[dict]:
    """Yield each split's `start` and `stop`: row group indices, or byte offsets past the header."""
    size = file["size_bytes"]
    split_bytes = file["location"]["piece_bytes"]
    if file["file_format"] == "csv":
        header_end = _find_header_end(file)
        for start in range(header_end, max(size, header_end + 1), split_bytes):
            yield {
                "header_end": header_end,
                "start": start,
                "stop": min(size, start + split_bytes),
            }
        return
    try:
        num_groups = pq.read_metadata(_open(file)).num_row_groups
    except ConnectionError:
        raise
    except (OSError, pa.ArrowException):
        # Plan a single split; decoding it will hit the same error and report it.
        num_groups = 0
    starts = range(0, max(num_groups, 1), max(1, num_groups * split_bytes // size))
    yield from (
        {"start": start, "stop": min(num_groups, start + starts.step)}
        for start in starts
    )


def trace_quotes(piece: dict) -> Iterator[dict]:
    """Yield a CSV range's end state and first record offset for each possible start state."""
    data = _read_csv_bytes(piece, piece["start"], piece["stop"])
    end_states = []
    record_starts = []
    for prefix in _QUOTE_STATE_PREFIXES:
        text = prefix + data
        if _ends_in_quotes(text):
            end_states.append(_IN_QUOTES)
        else:
            end_states.append(
                _BETWEEN_FIELDS if _ends_in_quotes(text + b'"') else _IN_PLAIN_FIELD
            )
        match = _REST_OF_RECORD.match(text)
        record_starts.append(match and piece["start"] + match.end() - len(prefix))
    yield {"end_states": end_states, "record_starts": record_starts}


def align_to_records(ranges: pa.Table) -> pa.Table:
    """Align one file's traced ranges to record boundaries by propagating the parser state."""
    first, *remaining = ranges.sort_by("start").to_pylist()
    state = first["end_states"][_BETWEEN_FIELDS]
    bounds = [first["start"]]
    for piece in remaining:
        bounds += filter(None, [piece["record_starts"][state]])
        state = piece["end_states"][state]
    spans = itertools.pairwise([*bounds, first["size_bytes"]])
    return pa.Table.from_pylist(
        [first | {"start": a, "stop": b} for a, b in spans], ranges.schema
    )


def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's blocks with its `file_path` and `start`. Row numbers restart per split."""
    for batch in batches:
        for piece in batch.to_pylist():
            read = functools.partial(_read_split, piece, _open(piece))
            split_key = {"file_path": [piece["file_path"]], "start": [piece["start"]]}
            for block in decoders.iter_blocks(piece["file_format"], read):
                yield pa.record_batch(split_key | block)


def digest(piece: dict) -> Iterator[dict]:
    """Yield the SHA-256 digest of up to `piece_bytes` bytes at offset `start`."""
    data = _open(piece).between(
        piece["start"], piece["start"] + piece["location"]["piece_bytes"]
    )
    yield {"digest": hashlib.sha256(data).hexdigest()}


def _open(file: dict) -> RandomAccessFile:
    return RandomAccessFile(file["location"]["path"])


def _read_csv_bytes(
    file: dict, start: int, stop: int, handle: RandomAccessFile | None = None
) -> bytes:
    data = (handle or _open(file)).between(start, stop)
    return data.replace(b"\t", b",") if file["has_tabs"] else data


def _ends_in_quotes(text: bytes) -> bool:
    return _UP_TO_OPEN_QUOTE.match(text).end() < len(text)


def _find_header_end(file: dict) -> int:
    """Return the header's end offset, or the file size if it is unterminated or too long."""
    max_length = min(file["size_bytes"], file["location"]["max_record_bytes"])
    for length in (_INITIAL_READ_BYTES, max_length):
        head = _read_csv_bytes(file, 0, length)
        start = _BEFORE_HEADER.match(head).end()
        if header := _REST_OF_RECORD.match(head[start:]):
            return start + header.end()
    return file["size_bytes"]


def _read_split(piece: dict, file: RandomAccessFile) -> decoders.DecodedFile:
    if piece["file_format"] == "parquet":
        return decoders.decode_row_groups(file, range(piece["start"], piece["stop"]))
    spans = [(0, piece["header_end"]), (piece["start"], piece["stop"])]
    limits = piece["location"]
    if any(
        b - a > limits["piece_bytes"] + limits["max_record_bytes"] for a, b in spans
    ):
        raise ValueError(f"a record is longer than {limits['max_record_bytes']} bytes")
    return decoders.DECODERS["csv"](
        b"".join(_read_csv_bytes(piece, *span, file) for span in spans)
    )
