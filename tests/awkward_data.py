"""Edge-case dataset generator. All values, including the corrupted text, are synthetic.

Values have low cardinality, so ties and duplicates are common. The market, order and uploader keys are each
skewed to one hot value in a third of the rows. Any column may be null, and timestamps cluster around hour,
day and daylight-saving boundaries.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderlake.sources.dataset import INPUT_TABLES

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "DECIMAL(18,2)": pa.decimal128(18, 2),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

EDGE_CASE_PRICES = [
    "0",
    "-1",
    "0.01",
    "131071.99",
    "131072.01",
    "131072.02",
    "-131072.01",
    "999999999999.99",
]
EDGE_CASE_NUMBERS = [
    *[
        "",
        " 7 ",
        "+0034",
        "12.0",
        "12.5",
        "-12.5",
        ".5",
        "5.",
        "1.2e+02",
        "1E2",
        "-0",
        "0.004",
        "0.005",
    ],
    *[
        "2147483647",
        "2147483647.5",
        "-2147483648",
        "-2147483649",
        "3000000000",
        "1e30",
        "1e16",
    ],
    *[
        "NaN",
        "Infinity",
        "true",
        "0x1F",
        "1,250.00",
        "1d",
        "1 2",
        "1e",
        ".",
        "\t7",
        "٣",
        'no "id"',
    ],
]
EDGE_CASE_NAMES = [
    *[
        None,
        "",
        " padded ",
        "NULL",
        "412E3",
        "00412",
        "O'Hare",
        "back\\slash\\",
        "\\'",
        'a "b", c',
    ],
    *[
        "two\nlines",
        "return\r",
        "line\u2028separator",
        "\u00e9",
        "e\u0301",
        "x'),(7,'y",
        "$1",
    ],
    *["𝒳" * 64, "y" * 65, "'" * 64, "z" * 128, "z" * 129],
]
EDGE_CASE_IDS = [-5, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1]


def write_edge_case_dataset(output_dir: Path, seed: int, size: int) -> str:
    """Write all input tables and return the output directory. The larger tables have about ``size`` rows."""
    rng = random.Random(seed)
    reports = [
        _random_report(rng, report_id)
        for report_id in rng.sample(range(-size, 2 * size), size)
    ]
    static_ids = [*range(1, 60), *EDGE_CASE_IDS][:size]
    tables = {
        "orders_raw": [{"id": i - 5, **_random_content(rng)} for i in range(size)],
        "stored_orders": [
            {"id": 2 * i, **_random_content(rng, systems=range(3, 15))}
            for i in range(size)
        ],
        "order_reports": reports + rng.choices(reports, k=size // 10),
        "dump_lines": [_random_dump_line(rng, i) for i in range(size // 3)],
        "script_lines": [_random_script_line(rng, i) for i in range(size // 20)],
        "upstream_regions": [
            {"region_id": key, "region_name": _random_name(rng)}
            for key in static_ids
            if key != 2
        ],
        "upstream_systems": [
            {
                "system_id": key,
                "region_id": rng.choice([1, 1, 2, 3, None, 2**40]),
                "system_name": _random_name(rng),
            }
            for key in static_ids
            if key != 4
        ],
        "upstream_types": [
            {
                "type_id": key,
                "type_name": _random_name(rng),
                "market_group_id": rng.choice([1, 2, None]),
            }
            for key in static_ids
            if key != 3
        ],
    }
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        write_table(output_dir, table_name, rows)
    return str(output_dir)


def write_table(output_dir: Path, table_name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in INPUT_TABLES[table_name].items()
        }
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema), output_dir / f"{table_name}.parquet"
    )


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.05
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {
        column: _maybe_edge_case(rng, value, [None], 0.02)
        for column, value in row.items()
    }


def _random_content(rng: random.Random, systems: range = range(1, 13)) -> dict:
    is_hot_key = rng.random() < 1 / 3
    row = {
        "region_id": 1 if is_hot_key else rng.randint(1, 4),
        "system_id": 5 if is_hot_key else rng.choice(systems),
        "station_id": 1 if is_hot_key else rng.randint(1, 8),
        "type_id": 1 if is_hot_key else int(rng.triangular(1, 120, 1)),
        "bid": _maybe_edge_case(rng, rng.randint(0, 1), [2, -1]),
        "price": Decimal(
            _maybe_edge_case(rng, str(rng.randint(4, 40) ** 2 / 4), EDGE_CASE_PRICES)
        ),
        "volume": _maybe_edge_case(
            rng, rng.choice([1, 2, 5, 10, 990]), [0, 0, -1, 2_000_000_000], 0.1
        ),
    }
    return _inject_nulls(rng, row)


def _random_report(rng: random.Random, report_id: int) -> dict:
    jitter = timedelta(microseconds=_maybe_edge_case(rng, 0, [-1, 1, 500_000], 0.2))
    reported_at = datetime(2024, 3, rng.choice([2, 9, 10, 10, 11, 16])) + timedelta(
        minutes=10 * rng.randrange(30)
    )
    reported_at = (
        _maybe_edge_case(rng, reported_at, [datetime(1969, 12, 31, 23, 50)], 0.005)
        + jitter
    )
    lag_seconds = _maybe_edge_case(
        rng, rng.choice([0, 30, 3600]), [-0.5, -7200, 3600.000001, 3601, 900_000], 0.4
    )
    content = _random_content(rng)
    details = {
        "order_id": 7 if rng.random() < 1 / 3 else rng.randint(1, 2_000),
        "min_volume": rng.choice([1, 1, 50]),
        "vol_entered": rng.choice([10, 1_000]),
        "issued_at": datetime(2024, 3, rng.randint(1, 10), rng.choice([0, 2])) + jitter,
        "duration_days": _maybe_edge_case(
            rng, rng.choice([1, 3, 7, 90]), [0, -1, 2**31 - 1]
        ),
        "reporter_id": 1 if rng.random() < 1 / 3 else rng.randint(2, 400),
        "reported_at": reported_at,
    }
    ingest_metadata = {
        "report_id": report_id,
        "received_at": reported_at + timedelta(seconds=lag_seconds),
    }
    return {
        **ingest_metadata,
        "vol_remain": content.pop("volume"),
        **content,
        **_inject_nulls(rng, details),
    }


def _random_dump_line(rng: random.Random, row_index: int) -> dict:
    *leading_values, volume = _random_content(rng).values()
    values = [
        row_index,
        *leading_values,
        1,
        volume,
        *rng.choice([[], ["90 d, 0 h", 'a "note"']]),
    ]
    fields = [
        _maybe_edge_case(
            rng, "" if value is None else str(value), EDGE_CASE_NUMBERS, 0.04
        )
        for value in values
    ]
    quoted_fields = ['"' + field.replace('"', '""') + '"' for field in fields]
    line = ",".join(
        _maybe_edge_case(rng, quoted, [unquoted], 0.3)
        for quoted, unquoted in zip(quoted_fields, fields)
    )
    truncated = line[: rng.randrange(len(line))]
    line = _maybe_edge_case(
        rng,
        line,
        [
            "",
            "  ",
            "\t",
            ",,,,,,,,",
            "#" + line,
            truncated,
            truncated,
            line + ',"',
            'x"a,b"' + line,
        ],
        0.1,
    )
    return {
        "line_id": 3 * row_index,
        "file_name": (
            f"dump {row_index % 5}.csv" if row_index != 77 else "only a header.csv"
        ),
        "dump_day": date(2024, 3, 11 + row_index % 5 // 2),
        "line_no": (
            1 if row_index == 77 else row_index // 5 + (2 if row_index % 5 == 4 else 1)
        ),
        "line": line,
    }


def _random_name(rng: random.Random) -> str | None:
    return _maybe_edge_case(rng, rng.choice(["Alder", "Birch"]), EDGE_CASE_NAMES, 0.6)


def _random_script_line(rng: random.Random, row_index: int) -> dict:
    script_name = rng.choice(["regions", "systems", "types"])
    id_count = _maybe_edge_case(rng, 2 if script_name == "systems" else 1, [1, 2, 3])
    edge_case_ids = [*EDGE_CASE_IDS, "NULL", "007", "+7", "9" * 30]
    ids = [
        str(_maybe_edge_case(rng, rng.randint(1, max_id), edge_case_ids, 0.15))
        for max_id in [80, 2, 2][:id_count]
    ]
    name = _random_name(rng)
    if name is None or "\n" in name or "\r" in name:
        literal = "NULL"
    else:
        literal = (
            "'"
            + _maybe_edge_case(
                rng, name.replace("\\", "\\\\").replace("'", "\\'"), [name], 0.2
            )
            + "'"
        )
    line = f"INSERT INTO {_maybe_edge_case(rng, script_name, ['types', 'outposts'])} VALUES({','.join(ids)},{literal})"
    line = _maybe_edge_case(
        rng,
        line,
        ["", " ", "-- note", line + ";", line + " ", line.lower(), line[:-1]],
        0.15,
    )
    return {
        "line_id": -row_index,
        "script_name": script_name,
        "line_no": 2 * row_index + 1,
        "line": line,
    }
