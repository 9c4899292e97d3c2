"""Generate a small random archive with a high rate of every type of data quality issue.

All names, addresses, card numbers and corrupt files are synthetic test data.
"""

import datetime
import itertools
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.sources.feeds import FEEDS, Feed, ParseMode
from tests.support.exports import WRITERS


def _make_skewed_ids(prefix: str, count: int) -> list[str | None]:
    """Build an ID pool with one hot key (about a third of draws) plus null, empty and padded IDs."""
    edge_case_ids = [
        None,
        None,
        "",
        f"{prefix}1 ",
        f"{prefix.lower()}1",
        f"{prefix}～",
        f"{prefix}😀",
    ]
    hot_ids = [f"{prefix}0"] * (count // 2 + 3)
    return [f"{prefix}{number}" for number in range(count)] + edge_case_ids + hot_ids


_DATES = [
    *(f"2023-{month:02}-{day:02}" for month in (1, 4, 6, 7, 9) for day in (1, 12, 28)),
    *(
        "2023-03-12 02:30:00",
        "2023-06-30T23:59:59",
        " 07/01/2023 ",
        "02/28/2023 08:00:00",
    ),
    *(
        "2023-02-30",
        "31/12/2021",
        "0000-01-01",
        "2023-1-5",
        "2023-01-05 24:00:00",
        "2023-01-05\n",
    ),
    *("2023", "2023-01-05 10:00", "10days", "", None),
]
_WORDS = [
    "north",
    "North",
    " north ",
    "NA",
    "",
    "  ",
    'a "b", c',
    "two\nlines",
    "Åland",
    None,
]
_VALUE_POOLS = {
    "order_id": _make_skewed_ids("O", 40),
    "user_id": _make_skewed_ids("U", 24),
    "product_id": _make_skewed_ids("P", 8),
    "campaign_id": _make_skewed_ids("C", 6),
    "merchant_id": _make_skewed_ids("M", 4),
    "staff_id": _make_skewed_ids("S", 6),
    "name": [
        "Ana Voss",
        "ana voss ",
        "Anna Vos",
        "Ana Vöß",
        "A😀a Voss",
        "Bo",
        "B",
        " ",
        None,
    ],
    "city": ["Eldmere", "Eldmere", "Eldmere", "eldmere", "", None],
    "birthdate": [
        "1990-05-01",
        "05/01/1990",
        "1990-05-01 10:00:00",
        "1990-05-02",
        "soon",
        None,
    ],
    "device_address": [
        *(f"000{number}" for number in range(200)),
        *[""] * 40,
        *[None] * 40,
    ],
    "credit_card_number": [
        *(f"000{number}" for number in range(400)),
        *[""] * 80,
        *[None] * 80,
    ],
    "creation_date": _DATES,
    "transaction_date": _DATES,
    "estimated_arrival": [
        *("0days", "5days", "07 Days", "30d", "3-5 days", "soon", "", None),
        *("2023-08-01", "2900000", "2914000", "9" * 22),
    ],
    "price": [
        *(
            1.005,
            -1.005,
            2.675,
            19.99,
            19.99,
            5.0,
            0.0,
            1e-7,
            99999999.99,
            99999999.995,
            1e300,
        ),
        *(math.inf, -math.inf, math.nan, None),
    ],
    "quantity": [
        *("1", "2pcs", "3 pieces", "-3", "1.5kg", "none", "", "３pcs", None),
        *("2147483647", "2147483648", "9" * 24),
    ],
    "discount": [
        *(
            "5%",
            "10%%",
            "12.5pct",
            ".5%",
            "5.%",
            "-5%",
            "7,5%",
            "2.345",
            "999.994",
            "999.995%",
        ),
        *("1000%", "9" * 50, "1.2.3", ".", "free", "", None),
    ],
    "availed": [0, 0, 1, 1, 2, -1, None],
    "delay_minutes": [0, 1, 2, 3, 7, 90, -3, 2**31 - 1, None],
}
_ARROW_TYPES = {ParseMode.NUMBER: pa.float64(), ParseMode.INTEGER: pa.int32()}
_DELIVERY_DAYS = [
    datetime.date(2022, 12, 31),
    *(datetime.date(2023, m, 1) for m in (3, 7, 10)),
]
_FILE_NUMBERS = (1, 2, 10, 11, 20, 3)


def _generate_rows(feed: Feed, rng: random.Random) -> list[list]:
    num_rows = (
        rng.randint(25, 45) if feed.name.startswith("line_item") else rng.randint(3, 25)
    )
    pools = [_VALUE_POOLS.get(column.name, _WORDS) for column in feed.columns]
    return [[rng.choice(pool) for pool in pools] for _ in range(num_rows)]


def _generate_row_table(feed: Feed, rng: random.Random) -> pa.Table:
    fields = [
        (column.name, _ARROW_TYPES.get(column.reading, pa.string()))
        for column in feed.columns
    ]
    fields += [("source_file", pa.string()), ("source_row", pa.int64())]
    schema = pa.schema([*fields, ("delivered_on", pa.date32())])
    rows = []
    for file_number in _FILE_NUMBERS:
        file_name, delivery_date = f"{feed.name}_{file_number}.csv", rng.choice(
            _DELIVERY_DAYS
        )
        rows += [
            [*row, file_name, i, delivery_date]
            for i, row in enumerate(_generate_rows(feed, rng))
        ]
    rng.shuffle(rows)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _generate_raw_files(feed: Feed, rng: random.Random) -> dict[str, bytes]:
    stem, files = feed.pattern.removesuffix("*"), {}
    headers = ["Unnamed: 0", *(column.header or column.name for column in feed.columns)]
    for file_number, (extension, writer) in zip(
        _FILE_NUMBERS, WRITERS.items(), strict=True
    ):
        rows = [[i, *row] for i, row in enumerate(_generate_rows(feed, rng))]
        column_indices = rng.sample(
            range(len(headers)), len(headers) - (rng.random() < 0.3)
        )
        reordered = [[row[i] for i in column_indices] for row in [headers, *rows]]
        files[f"{stem}{file_number}.{extension}"] = writer(reordered[0], reordered[1:])
    files[f"{stem}_empty.csv"] = files[f"{stem}_empty_copy.csv"] = WRITERS["csv"](
        headers, []
    )
    files[f"{stem}_old.CSV"] = files[f"{stem}1.csv"]
    files[f"{stem}_cut.xlsx"] = files[f"{stem}3.xlsx"][:200]
    return files


def write_messy_archive(folder: Path, seed: int = 0) -> None:
    """Write a row table and raw files for every feed."""
    rng = random.Random(seed)
    files = {
        "enterprise/readme.txt": b"Rosters follow.",
        "business/draft.csv": b"a\n1\n",
    }
    for feed in FEEDS.values():
        pq.write_table(_generate_row_table(feed, rng), folder / f"{feed.name}.parquet")
        files |= _generate_raw_files(feed, rng)
    delivery_dates = list(itertools.islice(itertools.cycle(_DELIVERY_DAYS), len(files)))
    columns = {
        "file_path": list(files),
        "delivered_on": delivery_dates,
        "file_bytes": list(files.values()),
    }
    pq.write_table(pa.table(columns), folder / "feed_files.parquet")
