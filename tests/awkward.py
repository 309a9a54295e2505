"""Edge-case test tables with low-cardinality keys, many duplicates and boundary values.

All data is synthetic, including the corrupted lines and files.
"""

import datetime as dt
import math
import random
import shutil
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.sources.tables import SCHEMAS, get_table_path

NAN = math.nan
BRANCHES = ["0001", "01", " 1"]

# The last two values sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    None,
    "NA",
    "",
    "card",
    "Card",
    "card_2",
    " card",
    "a.b",
    "x`y",
    'say "hi", ok',
    "não",
    "～",
    "\U0001f600",
]


def write_tables(
    tables: dict[str, list[tuple]], output_dir: Path, model_source_dir: str
) -> str:
    """Write every table (empty unless provided in `tables`) and copy the saved neural network tables."""
    for name, ddl in SCHEMAS.items():
        if name.startswith("net_"):
            shutil.copyfile(
                get_table_path(model_source_dir, name), get_table_path(output_dir, name)
            )
        else:
            write_rows(tables.get(name, []), ddl, get_table_path(output_dir, name))
    return str(output_dir)


def write_rows(rows: list[tuple], ddl: str, path: str) -> None:
    """Write rows to a single Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def generate_tables() -> dict[str, list[tuple]]:
    """Generate deterministic edge-case rows, keyed by table name."""
    rng = random.Random(7)
    return {
        "bank_accounts": _generate_accounts(rng),
        "account_closures": _generate_closures(rng),
        "unit_population": _generate_populations(rng),
        "credit_train": _generate_applicants(
            rng, 240, EDGE_CASE_TEXTS[:-1], form_versions=[0.1, None]
        ),
        "credit_test": _generate_applicants(
            rng, 90, EDGE_CASE_TEXTS, form_versions=[0.1, 2.0, None]
        ),
        "loan_outcomes": _generate_loans(rng),
        "survey_responses": _generate_survey_responses(rng),
        "survey_lines": _generate_raw_lines(rng),
        "digit_images": _generate_images(rng),
        "digit_files": _generate_image_files(rng),
    }


def encode_png(
    image: np.ndarray, filters: tuple[int, ...] = (0,), split_data: bool = False
) -> bytes:
    """Encode a height x width x channels array as an 8-bit PNG, cycling through the given scanline filters."""
    height, width, channels = image.shape
    scanlines = np.pad(image.reshape(height, -1).astype(int), ((1, 0), (channels, 0)))
    data = b""
    for row in range(1, height + 1):
        left = scanlines[row, :-channels]
        up = scanlines[row - 1, channels:]
        up_left = scanlines[row - 1, :-channels]
        neighbours = np.array([left, up, up_left])
        paeth = np.choose(
            np.abs(left + up - up_left - neighbours).argmin(axis=0), neighbours
        )
        filter_type = filters[row % len(filters)]
        predictor = [0, left, up, (left + up) // 2, paeth][filter_type]
        data += bytes([filter_type, *((scanlines[row, channels:] - predictor) % 256)])
    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 2: 4, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    compressed = zlib.compress(data)
    parts = [compressed[:5], compressed[5:]] if split_data else [compressed]
    return build_png_from_chunks(
        (b"IHDR", header), *((b"IDAT", part) for part in parts), (b"IEND", b"")
    )


def build_png_from_chunks(*chunks: tuple[bytes, bytes]) -> bytes:
    """Build a PNG with correct chunk lengths and CRCs, without validating the chunk data."""
    framed = (
        struct.pack(">I", len(d)) + tag + d + struct.pack(">I", zlib.crc32(tag + d))
        for tag, d in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)


def _parse_dates(*iso_dates: str | None) -> list[dt.date | None]:
    return [iso_date and dt.date.fromisoformat(iso_date) for iso_date in iso_dates]


_CLOSURE_DATES = _parse_dates(
    "2011-12-31",
    "2012-01-01",
    "2012-02-29",
    "2014-06-15",
    "2015-12-01",
    "2017-03-31",
    "2017-04-30",
    "2017-05-01",
)


def _generate_accounts(rng: random.Random) -> list[tuple]:
    open_dates = _parse_dates(
        None,
        "2011-12-31",
        "2012-01-01",
        "2012-01-31",
        "2014-06-20",
        "2015-12-31",
        "2016-01-01",
    )
    ages = [
        dt.timedelta(days=365 * years + offset)
        for years in (18, 25, 50)
        for offset in (0, 1)
    ]
    boundary_birth_dates = [
        closure_date - age for closure_date in _CLOSURE_DATES for age in ages
    ]
    rows = [
        (
            1 if rng.random() < 1 / 3 else rng.randrange(2, 90),
            rng.choice(BRANCHES),
            rng.choice([None, 0, *(2**40 + rng.randrange(150) for _ in range(8))]),
            rng.choice([1] * 12 + [2, 0, None]),
            rng.choice(
                [
                    *boundary_birth_dates,
                    None,
                    None,
                    dt.date(1900, 1, 1),
                    dt.date(2090, 1, 1),
                ]
            ),
            rng.choice(open_dates),
            None,
            rng.choice(
                ["01", "012", "02", "02x", "03"] * 3 + ["04", "1", " 1", "", None]
            ),
        )
        for _ in range(900)
    ]
    return [*rows, *rows[:30], (5, "late", 9, 1, None, dt.date(2017, 8, 1), None, "01")]


def _generate_closures(rng: random.Random) -> list[tuple]:
    arrival_times = [
        dt.datetime(2015, 1, 1),
        dt.datetime(2017, 3, 31, 23, 59, 59, 999_999),
        dt.datetime(2017, 4, 1),
    ]
    closures = [
        (rng.randrange(2, 100), rng.choice([None, *_CLOSURE_DATES])) for _ in range(260)
    ]
    closures += [
        (1, dt.date(2011, 1, 1) + dt.timedelta(days=rng.randrange(2500)))
        for _ in range(130)
    ]
    reasons = [None, "moved", "fees;\n too high"]
    rows = [
        (
            key,
            rng.choice(BRANCHES),
            date,
            rng.choice(reasons),
            rng.choice(arrival_times),
        )
        for key, date in closures
    ]
    return [
        *rows,
        *rows[:30],
        (5, "unknown", dt.date(2013, 1, 1), None, arrival_times[0]),
    ]


def _generate_populations(rng: random.Random) -> list[tuple]:
    unit_populations = {
        "01": [399_999.5],
        "02": [400_000.0, NAN],
        "03": [5e5, 3e5, 3e5],
        "04": [None, NAN],
        None: [1.0],
    }
    return [
        (unit, branch, population, *(rng.choice([None, 1.5]) for _ in range(5)))
        for branch in [*BRANCHES, None]
        for unit, populations in unit_populations.items()
        for population in populations
    ]


def _generate_applicants(
    rng: random.Random, n_rows: int, categories: list, form_versions: list
) -> list[tuple]:
    def sample_numeric_feature() -> float | None:
        return rng.choice([None, NAN, 0.0, *(rng.gauss(3, 4) for _ in range(14))])

    rows = []
    for row_id in range(n_rows):
        label = rng.choice([0] * 14 + [1, 1, None, 9])
        keys = (
            3 * row_id - 5,
            rng.choice([None, 0, 0, *range(1, 12)]),
            rng.choice([None, 201606, 201607]),
            label,
        )
        features = [
            *(sample_numeric_feature() for _ in range(10)),
            None if label == 1 else 2.5,
            rng.choice(form_versions),
            None,
        ]
        rows.append(
            (*keys, rng.choice(categories), rng.choice(categories[:5]), *features)
        )
    return rows


def _generate_loans(rng: random.Random) -> list[tuple]:
    edge_case_scores = [
        None,
        NAN,
        -1.0,
        1.5,
        0.0,
        0.07,
        0.12,
        math.nextafter(0.12, 1),
        0.29,
        0.57,
        1.0,
    ]
    rows = []
    for loan_id in range(300):
        score = rng.choice([rng.choice(edge_case_scores), rng.random() ** 3])
        label = rng.choice([int(rng.random() < 0.03 + (score or 0))] * 12 + [None, 9])
        keys = (
            rng.choice([None, 0, 2**40 + 1]),
            rng.choice([None, *BRANCHES]),
            rng.choice([None, 201501, 201612]),
        )
        rows.append(
            (
                2**35 - loan_id,
                *keys,
                score,
                label,
                dt.datetime(2016, rng.randrange(1, 13), 28),
            )
        )
    single_class_rows = [
        (1, 5, "only good", 201413, 0.5, 0),
        (2, 5, "only bad", 201402, 0.5, 1),
    ]
    tied_score_rows = [(3, 5, "tied", 201403, 0.3, 0), (4, 5, "tied", 201403, 0.3, 1)]
    return [
        *rows,
        *rows[:20],
        *(
            (*row, dt.datetime(2015, 1, 1))
            for row in single_class_rows + tied_score_rows
        ),
    ]


def _get_survey_column_types() -> list[str]:
    return [field.split()[1] for field in SCHEMAS["survey_responses"].split(",")]


def _generate_survey_responses(rng: random.Random) -> list[tuple]:
    generators_by_type = {
        "bigint": lambda: rng.choice(
            [None, 7, 7, 7, 7, -1, 2**40, *(rng.randrange(70) for _ in range(6))]
        ),
        "string": lambda: rng.choice(EDGE_CASE_TEXTS),
        "double": lambda: rng.choice(
            [None, NAN, *(rng.randrange(40) / 2 for _ in range(25))]
        ),
        "int": lambda: rng.choice([None, 17, 18, 34, 35, 59, 60, 999]),
    }
    rows = [
        tuple(generators_by_type[dtype]() for dtype in _get_survey_column_types())
        for _ in range(160)
    ]
    return [*rows, *rows[:10], (99, *[None] * 30, "no figures", None, None)]


def _generate_raw_lines(rng: random.Random) -> list[tuple]:
    raw_integers = [
        "7",
        "7",
        "7",
        "+8",
        "-0",
        "007",
        " 12\t",
        "2147483648",
        "9223372036854775808",
        "1,0",
        "١٢",
        "",
        "NA",
    ]
    values_by_type = {
        "bigint": [*raw_integers, *map(str, range(60, 80))],
        "int": raw_integers,
        "double": ["1,5", "-2,25", "+3", "0"] * 9
        + ["2.5", ",5", "5,", "1e3", "NaN", "4O", "1,2,3", "5 ", " "],
        "string": [*EDGE_CASE_TEXTS[1:], "new", " NA\t", "na", '"open', "back\\", " "],
    }
    rows = [
        [rng.choice(values_by_type[dtype]) for dtype in _get_survey_column_types()]
        for _ in range(120)
    ]
    lines = [
        ";".join(rng.choice([row] * 6 + [row[:4], [*row, ""], [*row, "x", "4O"]]))
        for row in rows
    ]
    return list(
        enumerate([*lines, lines[0], "", " \t ", ";", "ID;P1;P2;CARTAO", "# 5"])
    )


def _generate_images(rng: random.Random) -> list[tuple]:
    def make_pixels(*tail: float | None) -> list:
        return [*(float(rng.randrange(256)) for _ in range(784 - len(tail))), *tail]

    images = [(28, 28, 1, make_pixels()) for _ in range(14)] + [
        (28, 28, 1, [0.0] * 784)
    ] * 2
    images += [
        (28, 28, 1, make_pixels(*tail))
        for tail in ([None], [NAN], [-1.0], [None, -1.0], [255.5], [None] * 784)
    ]
    images += [
        (28, 28, 1, None),
        (28, 28, 1, []),
        (None, 28, 1, make_pixels()),
        (56, 14, 1, make_pixels()),
        (28, 28, 3, [1.0]),
    ]
    labels = [0, 9, None, -1, 10, 3, 3]
    return [
        (100 - 3 * i, ("test", "train")[i % 2], labels[i % 7], *image)
        for i, image in enumerate(images)
    ]


def _generate_image_files(rng: random.Random) -> list[tuple]:
    np_rng = np.random.default_rng(rng.randrange(100))
    shapes = [(28, 28, 1), (28, 28, 3), (28, 28, 4), (14, 56, 1), (1, 1, 3)]
    valid_pngs = [
        encode_png(np_rng.integers(0, 256, shape), (0, 1, 2, 3, 4)) for shape in shapes
    ]
    contents = [
        *valid_pngs,
        valid_pngs[0],
        valid_pngs[0][:-1],
        valid_pngs[1][:200],
        b"",
        b"not an image",
    ]
    return [
        (i, f"scan {i}.png", dt.datetime(2017, 5, 3 - i % 3, 23, 59), data)
        for i, data in enumerate(contents)
    ]
