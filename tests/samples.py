"""Small synthetic test tables with deliberately dirty data."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gamereach.catalog import GAMES
from gamereach.model.recipe import Recipe
from gamereach.operators.forest import ForestSettings
from gamereach.runtime import MEMORY_CONF_KEY

FAST_RECIPE = Recipe(forest=ForestSettings(n_trees=5, max_depth=3))

# Force small tables through the large-data code paths: many partitions and no broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MEMORY_CONF_KEY: "-1",
}

_RANGE_BOUNDS = [
    0,
    *[step * 10**power for power in range(4, 9) for step in (2, 5, 10)][:13],
]
OWNERSHIP_RANGES = [f"{low}-{high}" for low, high in pairwise(_RANGE_BOUNDS)]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
}
_GAME_FIELDS = {
    name: _ARROW_TYPES[data_type] for name, data_type in GAMES.columns.items()
}
_TIMESTAMP_TYPE = pa.timestamp("us")
_RECORD_FIELDS = {
    "record_id": pa.int64(),
    "file_name": pa.string(),
    "record_no": pa.int64(),
    "record_text": pa.string(),
}
SCHEMAS = {
    "games": _GAME_FIELDS,
    "new_games": {
        name: _GAME_FIELDS[name] for name in _GAME_FIELDS if name != GAMES.target
    },
    "game_updates": {
        "update_id": pa.int64(),
        "app_id": pa.int64(),
        "crawled_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
        "delisted": pa.bool_(),
        **{name: _GAME_FIELDS[name] for name in GAMES.model_columns},
    },
    "score_requests": {
        "request_id": pa.int64(),
        "app_id": pa.int64(),
        "requested_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
        "payload": pa.list_(
            pa.struct({"feature": pa.string(), "raw_value": pa.string()})
        ),
    },
    "catalog_csv": _RECORD_FIELDS,
    "feature_csv": _RECORD_FIELDS,
    "owner_buckets": {"owners_range": pa.string(), "bucket_no": pa.int64()},
}

# Tags correlated with high ownership. They differ only in case or Unicode normalization,
# or need escaping in CSV and SQL.
POPULAR_TAGS = ["Co-op", "co-op", "2.5D", "Caf\u00e9", "Cafe\u0301"]
POPULAR_TAGS += ['a "b"', "x`y'z", "two\nlines"]
_OTHER_TAGS = [
    "",
    "\U0001f3b2",
    "\uff5e",
    "zero\u200b",
    "back\\slash",
    "Puzzle",
    "null",
    "[]",
]
_PADDING = ["", "", "", " ", "\t", "\u00a0", "\u3000 ", "\u0085", "\n"]
_EDGE_CASE_CLASSES = ["0-0", " 0-20000", ""]
_EDGE_CASE_DATES = [
    "Mar 2019",
    "2019-03-07",
    "2019-3-7",
    "7 Mar, 2019",
    "Feb 30, 2019",
    "Feb 29, 1900",
    "Feb 29, 2000",
    "Oct 10, 1582",
    "Jan 1, 0000",
    "mAR 07, 2019",
    "March 7, 2019",
    "Mar  7, 2019",
    " Mar 7, 2019",
    "Mar 7, 2019\n",
    "Foo 7, 2019",
    "soon",
    "",
    None,
]
_EDGE_CASE_VALUES = [
    *[
        "0",
        "1",
        "0.0",
        "-0",
        "7",
        " +4.99 ",
        "12E+0",
        ".5",
        "5.",
        "1e30",
        "TRUE",
        "false",
    ],
    *["", " true", "yes", "7d", "3f", "0x1F", "NaN", "Infinity", "1e999"],
    *["\t1", "1\n", "\u0663", "."],
]
_FEATURE_NAMES = [
    *GAMES.measures,
    *GAMES.flags,
    *[f"Tag_{tag}" for tag in POPULAR_TAGS + _OTHER_TAGS],
    *["Genre_Action", "Num_Supported_Languages", "release_date_year"],
    *["Price", " positive", '"positive"', "tags", "Estimated_owners", ""],
]
_START_TIME = datetime(2025, 1, 1)


def make_game(app_id: int, **values) -> dict:
    """Build a game row with only its key, default platform flags and the given values."""
    return {"app_id": app_id, "windows": True, "mac": False, "linux": False, **values}


def make_crawl(
    update_id: int, app_id: int, hour: int, delisted: bool = False, **values
) -> dict:
    timestamp = _START_TIME + timedelta(hours=hour)
    metadata = {
        "update_id": update_id,
        "crawled_at": timestamp,
        "received_at": timestamp,
    }
    return make_game(app_id, **values) | metadata | {"delisted": delisted}


def csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def records(files: dict[str, list[str | None]]) -> list[dict]:
    """Build raw record rows from each file's record strings. A None header is omitted."""
    rows = [
        (file_name, *item)
        for file_name, texts in files.items()
        for item in enumerate(texts)
    ]
    return [
        dict(zip(_RECORD_FIELDS, (record_id, *row)))
        for record_id, row in enumerate(rows)
        if row[2] is not None
    ]


def write_table(path: Path, table_name: str, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)
    return str(path)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables as Parquet. Omitted tables are empty, except for the ownership ranges."""
    buckets = [
        {"owners_range": label, "bucket_no": index}
        for index, label in enumerate(OWNERSHIP_RANGES)
    ]
    tables = {"owner_buckets": buckets[::-1], **tables}
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def _join_with_padding(rng: random.Random, tokens: list[str]) -> str:
    return ",".join(
        rng.choice(_PADDING) + token + rng.choice(_PADDING) for token in tokens
    )


def make_edge_case_game(rng: random.Random, app_id: int) -> dict:
    """Generate a game whose ratings, tags and languages correlate with its class."""
    level = rng.choices(range(4), [6, 2, 2, 1])[0]
    tags = [tag for tag in POPULAR_TAGS if rng.random() < 0.1 + 0.25 * level]
    month = rng.choice(["Jan", "Mar", "Dec"])
    date = f"{month} {rng.randint(1, 4)}, {2020 + rng.randint(0, 3) - level}"
    values = {
        "game_name": rng.choice(
            ['The "Game"', "a,b", "line\r\nbreak", "back\\", " NA", "NA"]
        ),
        "release_date": date if rng.random() < 0.7 else rng.choice(_EDGE_CASE_DATES),
        "estimated_owners": (
            OWNERSHIP_RANGES[level]
            if rng.random() < 0.93
            else rng.choice(_EDGE_CASE_CLASSES)
        ),
        "peak_ccu": rng.choice([0, 0, -1, 2**40 * level]),
        "required_age": rng.choice([0, 0, 17]),
        "price": rng.choice([0.0, -0.0, 0.1, 4.99 * level, math.nan]),
        "dlc_count": 10**4 + rng.randint(0, 1 + level),
        "positive": int(10 ** (level + rng.random() * 1.5)),
        "negative": rng.randint(0, 10 + 20 * level),
        "score_rank": 99 if rng.random() < 0.05 else None,
        "user_score": 0,
        "recommendations": rng.randint(0, 10**6),
        "publishers": rng.choice(
            ["Big", "Big", "Big", "big", "Big ", f"Small {app_id % 40}"]
        ),
        "categories": rng.choice(
            ["Solo", "Solo,Online", "Online,Solo", "", "Solo,,Solo"]
        ),
        "genres": _join_with_padding(
            rng, ["Action"] * (level > 1) + rng.choices(["Indie", "indie", ""], k=2)
        ),
        "tags": _join_with_padding(rng, tags + rng.choices(_OTHER_TAGS, k=3)),
        "supported_languages": str(
            rng.sample(["Aic", "Bese", "Cish", "Dian"], 1 + level)
        ),
        "full_audio_languages": rng.choice(["[]", "['Aic']", "Aic, Aic", ""]),
        "average_playtime_forever": rng.randint(0, 5),
    }
    sampled_values = {
        name: value for name, value in values.items() if rng.random() > 0.06
    }
    flags = {"mac": rng.random() < 0.2 + 0.2 * level, "linux": rng.random() < 0.3}
    return make_game(
        app_id, **sampled_values, **flags, metacritic_score=80 if app_id % 2 else None
    )


def _make_edge_case_crawls(rng: random.Random) -> list[dict]:
    """Generate skewed crawls (a third for one game) with timestamp ties, delistings and duplicates."""
    rows = []
    for update_id in rng.sample(range(10_000), 400):
        app_id = 7 if rng.random() < 1 / 3 else rng.randint(200, 330)
        values = make_edge_case_game(rng, app_id)
        hour = rng.randint(0, 80)
        delisted = rng.random() < 0.1
        rows.append(make_crawl(update_id, hour=hour, delisted=delisted, **values))
    return rows + rng.choices(rows, k=40)


def _make_edge_case_requests(rng: random.Random) -> list[dict]:
    def make_payload_entry() -> dict | None:
        feature = rng.choice([*_FEATURE_NAMES, None])
        raw_value = rng.choice([*_EDGE_CASE_VALUES, None])
        return (
            {"feature": feature, "raw_value": raw_value}
            if rng.random() < 0.97
            else None
        )

    rows = []
    for request_id in range(200):
        timestamp = _START_TIME + timedelta(hours=rng.randint(0, 85))
        rows.append(
            {
                "request_id": request_id,
                "app_id": rng.choice(
                    [7, 7, None, 1, rng.randint(200, 330), rng.randint(200, 330)]
                ),
                "requested_at": timestamp,
                "received_at": timestamp,
                "payload": (
                    [make_payload_entry() for _ in range(request_id % 50)]
                    if request_id % 41
                    else None
                ),
            }
        )
    return rows + rng.choices(rows, k=20)


def _make_edge_case_catalog_csv(rng: random.Random) -> list[dict]:
    def make_record() -> str:
        values = make_edge_case_game(rng, rng.randint(1, 60))
        fields = [values.get(name) for name in GAMES.columns]
        if rng.random() < 0.4:
            dirty_values = [
                *_EDGE_CASE_VALUES,
                "N/A",
                "1,204",
                "+17",
                str(2**63),
                str(-(2**63)),
            ]
            fields[rng.randrange(len(fields))] = rng.choice(dirty_values)
        return csv_line([*fields, "extra"][: rng.choice([39] * 8 + [5, 19, 40])])

    header = ",".join(GAMES.columns)
    valid_record = "5" + "," * 16 + "true,FALSE,True"
    malformed_records = [
        valid_record + suffix
        for suffix in (',,"open', ',,a"b', ',,"a"b', ',, "a"', ",,a\nb", ',,"""')
    ]
    long_record = (
        "99," + csv_line(['x"y,\n' * 30_000]) + "," * 15 + '"true",false,false,"NA"'
    )
    return records(
        {
            "a.csv": [header, *[make_record() for _ in range(150)], long_record],
            "b.csv": [header, valid_record, *malformed_records, "", header],
            "header only.csv": [header],
            "headless.csv": [None, make_record(), make_record()],
        }
    )


def _make_edge_case_feature_csv(rng: random.Random) -> list[dict]:
    files = {"header only.csv": ["price"], "headless.csv": [None, "1,2", ""]}
    for file_no in range(4):
        header = rng.choices(_FEATURE_NAMES, k=40)
        lengths = [rng.choice([40, 40, 40, 1, 25, 41]) for _ in range(20)]
        rows = [rng.choices(_EDGE_CASE_VALUES, k=length) for length in lengths]
        files[f"{file_no}.csv"] = [",".join(fields) for fields in (header, *rows)]
    return records(files)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    games = [make_edge_case_game(rng, app_id) for app_id in range(-2, 300)]
    games.append(make_game(2**62))
    games.append(
        make_game(
            2**62 + 1,
            estimated_owners=OWNERSHIP_RANGES[-1],
            metacritic_score=1,
            genres="Rare",
        )
    )
    new_games = [make_edge_case_game(rng, 2**33 + offset) for offset in range(40)]
    new_games += [
        make_game(1),
        make_game(2, tags="Brand new, Co-op", supported_languages="Eese,Fic"),
    ]
    crawls = _make_edge_case_crawls(rng)
    unseen_tokens = {"tags": "Fresh, Fresh,Puzzle", "genres": "Puzzle"}
    crawls += [make_crawl(20_000 + n, n % 3, 50 - n, **unseen_tokens) for n in range(6)]
    return {
        "games": rng.sample(games, len(games)),
        "new_games": new_games,
        "game_updates": rng.sample(crawls, len(crawls)),
        "score_requests": _make_edge_case_requests(rng),
        "catalog_csv": _make_edge_case_catalog_csv(rng),
        "feature_csv": _make_edge_case_feature_csv(rng),
    }
