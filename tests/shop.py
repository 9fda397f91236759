"""A small synthetic marketplace dataset for tests, covering the edge cases that the table schemas allow."""

import gzip
import itertools
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextbuy.sources.tables import SCHEMAS

WORDS = [
    "celular",
    "azul",
    "tênis",
    "rojo",
    "mesa",
    "pneu",
    "2,75",
    "18",
    "capa",
    "nulo",
]
UNKNOWN_ITEM = 999
HUGE_ITEM = 2**62 + 5

# One hour before daylight saving time starts in the test session's time zone.
_START_TIME = datetime(2023, 3, 12, 1, 0)

_EDGE_CASE_ITEMS = [
    (-7, "Celular Azul", "MLB-PHONES", "MLB1", 0.0, "new"),
    (HUGE_ITEM, "celular  AZUL", "MLB-PHONES", "MLB1", 9999999.0, "used"),
    (101, None, None, "MLB2", None, None),
    (102, None, "ML", "MLM2", 10.0, "New"),
    (103, "", "", "", 10.0, "refurbished"),
    (104, "", "mlb-x", "MLA7", -5.0, "new"),
    (105, "🔥 tênis nulo", "MLA-SHOES", "MLA7", 0.1, "new"),
    (106, "pneu 2,75 " * 400, "MLM-TYRES", "007", 0.1, "used"),
]

_LONG_SEARCHES = [",".join("1" * 6000), "PNEU " * 900]
_EDGE_CASE_SEARCHES = [
    None,
    "",
    "   ",
    "123",
    "NULO",
    "xyzzy",
    '"MESA",\n\\ 🔍',
    "TÊNIS",
    *_LONG_SEARCHES,
]


def _generate_text(rng: random.Random) -> str:
    return " ".join(rng.choices([*WORDS, "xk9"], k=rng.randint(1, 3)))


def _generate_catalog(rng: random.Random) -> list[tuple]:
    items = list(_EDGE_CASE_ITEMS)
    for item_id in range(1, 41):
        site = "MLM" if item_id % 3 == 0 else "MLB"
        title = "Capa Azul" if item_id > 20 else _generate_text(rng).title()
        price = rng.choice(
            [None, round(rng.uniform(5, 500), 2), round(rng.uniform(50, 90), 2)]
        )
        items.append(
            (
                item_id,
                title,
                f"{site}-KIND{item_id % 7}",
                f"{site}{item_id}",
                price,
                rng.choice(["new", "used"]),
            )
        )
    return items


def _generate_events(
    rng: random.Random, session_ids: range, item_ids: list[int]
) -> list[tuple]:
    rows = []
    for seq in session_ids:
        event_time = _START_TIME
        pos = rng.choice([0, 0, 3])
        preferred_ids = [*rng.sample(item_ids, 3), 1]
        for _ in range(300 if seq == session_ids[1] else rng.choice([1, 2, 3, 6, 25])):
            event_time += timedelta(
                seconds=rng.choice([0, 0.6, 5, -5, 3600, 43200, 86405, 129600])
            )
            event_type = rng.choices(
                ["view", "search", None, "VIEW", "buy"], [12, 8, 1, 1, 1]
            )[0]
            item_id = (
                rng.choice([*preferred_ids, rng.choice(item_ids), None])
                if event_type != "search" or rng.random() < 0.1
                else None
            )
            query = (
                rng.choice(
                    [_generate_text(rng).upper(), rng.choice(_EDGE_CASE_SEARCHES)]
                )
                if event_type in ("search", None)
                else None
            )
            item_bought = rng.choice(item_ids) if rng.random() < 0.04 else None
            rows.append(
                (
                    seq,
                    pos,
                    event_type,
                    item_id,
                    query,
                    None if rng.random() < 0.1 else event_time,
                    item_bought,
                )
            )
            pos += rng.choice([1, 1, 1, 2, 70000, 200000])
        if rng.random() < 0.85:
            rows.append(
                (
                    seq,
                    pos,
                    rng.choice(["buy", None]),
                    None,
                    None,
                    None,
                    rng.choice([*preferred_ids, *preferred_ids, None]),
                )
            )
    return [*rows, (session_ids[-1] + 7, 2**31 - 1, "buy", None, None, None, 101)]


def _generate_history_entry(rng: random.Random, item_ids: list[int]) -> dict:
    valid_timestamp = f"2023-03-{rng.randint(11, 13)}T02:{rng.randint(10, 59)}:07.900-0{rng.choice('4443')}00"
    timestamp = rng.choice(
        [
            *[valid_timestamp] * 9,
            None,
            "",
            "unknown",
            "2023-02-30T10:00:00.000-0400",
            "2023-03-07",
        ]
    )
    item_id = rng.choice(item_ids)
    info_by_type = {
        "view": [item_id, item_id, str(item_id), None, "x1"],
        "search": [_generate_text(rng).upper(), "123", 77, None],
    }
    event_type = rng.choice(list(info_by_type))
    return {
        "event_type": event_type,
        "event_info": rng.choice(info_by_type[event_type]),
        "event_timestamp": timestamp,
    }


def _generate_session_lines(rng: random.Random, item_ids: list[int]) -> list[tuple]:
    # These lines are deliberately malformed or incomplete.
    edge_case_lines = [
        "",
        "retrying",
        "{}",
        "[]",
        '{"user_history": [{"event_info": 4',
        '{"user_history": null, "item_bought": 1}',
        '{"user_history": [], "item_bought": 3}',
        '{"user_history": [{}], "item_bought": "3"}',
    ]
    rows = []
    for dataset in ("train", "test"):
        histories = [
            [_generate_history_entry(rng, item_ids) for _ in range(rng.randint(1, 6))]
            for _ in range(40)
        ]
        lines = [
            json.dumps({"user_history": history, "item_bought": rng.choice(item_ids)})
            for history in histories
        ]
        lines += [lines[0], *edge_case_lines]
        rng.shuffle(lines)
        rows += [(line_no, dataset, line) for line_no, line in enumerate(lines)]
    return rows


def _generate_catalog_lines(catalog: list[tuple]) -> list[tuple]:
    fields = ("item_id", "title", "domain_id", "category_id", "price", "condition")
    items_by_id = {item[0]: dict(zip(fields, item)) for item in catalog}
    records = [
        items_by_id[1],
        {**items_by_id[2], "title": "Mesa"},
        {**items_by_id[2], "title": items_by_id[2]["title"].upper(), "extra": [1]},
        {**items_by_id[3], "category_id": "MLB3", "price": "12.50"},
        {**items_by_id[4], "title": "Pneu 18", "price": "1.299,90"},
        {**items_by_id[101], "title": ""},
        {"item_id": 5, "category_id": "MLB5"},
        {
            "item_id": UNKNOWN_ITEM,
            "title": "Rojo",
            "category_id": "MLM9",
            "price": "NaN",
        },
        {"item_id": "6", "category_id": "MLB6"},
        {"item_id": None, "category_id": "MLB6"},
        {"item_id": 7, "category_id": None},
    ]
    # The last two lines are deliberately malformed.
    return list(
        enumerate([*map(json.dumps, records), "", '{"item_id": 8, "title": "cut o'])
    )


def _generate_external_recs(rng: random.Random, item_ids: list[int]) -> list[tuple]:
    scores = [None, -0.1, 0.0, 0.15, 0.3, 0.1499999, 1.95, 1.9500004, 1.96, 0.77]
    rows = [
        (
            recommender,
            seq,
            rank,
            rng.choice([*item_ids, 1, 1, 1, None]),
            rng.choice(scores),
        )
        for recommender in ("a", "B", "é/=1")
        for seq in rng.sample(range(0, 200, 2), 30)
        for rank in range(0, 13)
        if rng.random() < 0.8
    ]
    return [*rows, *rng.sample(rows, 50), ("late", 5000, 11, 1, 0.5)]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table, in the column order of ``SCHEMAS``."""
    rng = random.Random(seed)
    catalog = _generate_catalog(rng)
    item_ids = [*(item[0] for item in catalog), UNKNOWN_ITEM]
    feed_rows = [
        (seq, pos - 2, *rest)
        for seq, pos, *rest in _generate_events(rng, range(-5, 40), item_ids)
    ]
    return {
        "item_catalog": catalog,
        "train_events": _generate_events(rng, range(0, 160, 2), item_ids),
        "test_events": [
            row[:-1] for row in _generate_events(rng, range(3, 60), item_ids)
        ],
        "event_feed": [*feed_rows, *rng.choices(feed_rows, k=80)],
        "session_lines": _generate_session_lines(rng, item_ids),
        "catalog_lines": _generate_catalog_lines(catalog),
        "word_vectors": [
            (
                lang,
                word,
                [0.0 if word == "nulo" else rng.gauss(0, 1) for _ in range(50)],
            )
            for lang in ("pt", "es")
            for word in WORDS
            if (lang, word) not in (("pt", "rojo"), ("es", "tênis"))
        ],
        "outside_recs": _generate_external_recs(rng, item_ids),
        "session_risk": [
            (seq, rng.choice([None, 0.1, 0.7, 0.7, rng.random()])) for seq in range(60)
        ],
    }


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write one Parquet file with the table's schema, atomically so streaming readers never see a partial file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        temp_path,
    )
    temp_path.rename(path)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    for table_name, rows in tables.items():
        write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def write_raw_folder(raw_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the raw lines as gzip part files of up to five lines each, numbered without zero padding."""
    lines_by_dataset = {"catalog": [line for _, line in tables["catalog_lines"]]}
    for _, dataset, line in tables["session_lines"]:
        lines_by_dataset.setdefault(dataset, []).append(line)
    for subdir, lines in lines_by_dataset.items():
        (raw_dir / subdir).mkdir(parents=True)
        for part_index, batch in enumerate(itertools.batched(lines, 5)):
            content = "".join(f"{line}\n" for line in batch)
            (raw_dir / subdir / f"part-{part_index}.jl.gz").write_bytes(
                gzip.compress(content.encode())
            )
    return str(raw_dir)
