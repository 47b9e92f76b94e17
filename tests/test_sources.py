"""Tests for file readers and writers. The malformed CSV data in this module is synthetic."""

from __future__ import annotations

import csv
import gzip
import random
from itertools import batched, groupby

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gamereach.catalog import GAMES, SchemaError
from gamereach.functions.vectors import ENTRIES_TYPE
from gamereach.jobs.catalog import ingest_files, scan_records
from gamereach.model.features import INDICATOR, NUMERIC, Feature, FeatureSpace
from gamereach.operators.scale import ScaleParams
from gamereach.plans.ingest import csv_scan, infer_csv_types
from gamereach.sources import blocks
from gamereach.sources.feature_csv import FeatureFiles, write_feature_csv
from gamereach.sources.records import read_records
from gamereach.sources.versions import VersionedFolder
from tests.samples import make_edge_case_tables, csv_line, write_tables


def texts_by_file(records) -> dict[str, list[str]]:
    """Return each file's record texts in order, asserting that their numbering is contiguous."""
    files = {}
    for index, row in enumerate(sorted(records.collect())):
        texts = files.setdefault(row.file_name.rpartition("/")[2], [])
        assert (row.record_id, row.record_no) == (index, len(texts))
        texts.append(row.record_text)
    return files


@pytest.mark.parametrize("block_bytes", [61, 1 << 20])
def test_reads_quoted_records_across_block_boundaries(
    spark, tmp_path, configure, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", str(block_bytes))
    rng = random.Random(0)

    def field() -> str:
        return "".join(
            rng.choices(['"', ",", "\n", "\r\n", "a", "\u00e9"], k=rng.randint(0, 8))
        )

    files = {
        name: [csv_line([field(), field()]) for _ in range(90)]
        for name in ("a.csv", "b.csv")
    }
    files["a.csv"].insert(40, csv_line(["longer than\na block\n" * 20, "x"]))
    (tmp_path / "a.csv").write_text("\n".join(files["a.csv"]), "utf-8-sig", newline="")
    (tmp_path / "b.csv").write_text(
        "\r\n\r\n".join(files["b.csv"]) + "\r\n", "utf-8", newline=""
    )
    assert texts_by_file(read_records(spark, str(tmp_path))) == files


def test_stray_quote_does_not_corrupt_other_records(spark, tmp_path):
    texts = [
        "a,b",
        '1,5" disk',
        '2,"fine"',
        '3,"closed" early',
        "4,x",
        '5,"never',
        "closed",
    ]
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress("\n".join(texts).encode()))
    assert texts_by_file(read_records(spark, str(tmp_path))) == {"a.csv.gz": texts}


@pytest.mark.parametrize("block_bytes", [20_000, 1 << 20])
def test_recovers_valid_records_after_unclosed_quote(
    spark, tmp_path, configure, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", str(block_bytes))
    valid_lines = [f"{i},x" for i in range(blocks.MAX_AMBIGUOUS_LINES + 5)]
    long_record = csv_line([0, "\n".join(valid_lines)])
    texts = [
        "a,b",
        '1,"open',
        *valid_lines,
        '2,"fine"',
        long_record,
        '3,"open',
        *valid_lines,
    ]
    (tmp_path / "a.csv").write_text("\n".join(texts))
    assert texts_by_file(read_records(spark, str(tmp_path))) == {"a.csv": texts}


_EFFECTS = st.sampled_from([blocks.CONTINUES, blocks.CLOSES, blocks.BREAKS])
_BLANK = st.just((False, False, blocks.CONTINUES))
_LINES = st.tuples(st.just(True), st.booleans(), _EFFECTS) | _BLANK


@settings(deadline=None, derandomize=True, max_examples=500)
@given(st.lists(_LINES, min_size=1), st.integers(1, 5))
def test_records_are_independent_of_block_boundaries(line_specs, lines_per_block):
    lines = [blocks.Line(*spec, str(index)) for index, spec in enumerate(line_specs)]

    def read_blocks(line_blocks: list) -> list[tuple[int, str]]:
        plans = blocks.plan_file(map(blocks.summarise, line_blocks), 0)
        rows = [
            row
            for plan, block in zip(plans, line_blocks)
            for row in plan.records(block)
        ]
        by_id = groupby(rows, lambda row: row[0])
        records = [
            (record_id, "\n".join(row[1] for row in group))
            for record_id, group in by_id
        ]
        assert [n for n, _ in records] == list(
            range(sum(plan.n_records for plan in plans))
        )
        return records

    assert read_blocks(list(batched(lines, lines_per_block))) == read_blocks([lines])


@pytest.mark.parametrize("quoting", [True, False])
def test_read_fails_if_block_boundaries_change(spark, tmp_path, configure, quoting):
    (tmp_path / "a.csv").write_text("a,b\n" * 100)
    records = read_records(spark, str(tmp_path), quoting=quoting)
    configure("spark.sql.files.maxPartitionBytes", "250")
    with pytest.raises(Exception, match="changed while they were being read"):
        records.collect()


def test_reads_one_record_per_line_when_quoting_is_disabled(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "50")
    texts = [f'"{i},x' for i in range(60)]
    (tmp_path / "a.csv").write_text("\n\n".join(texts))
    (tmp_path / "b.csv").write_text("only,header\n")
    (tmp_path / "empty.csv").write_text("")
    actual = texts_by_file(read_records(spark, str(tmp_path), quoting=False))
    assert actual == {"a.csv": texts, "b.csv": ["only,header"]}


def test_scan_schema_inference_matches_pandas(spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_text(
        'Id,Peak CCU,v1.5,Mac,About\n1,NA,1.5,True,"a,""b""\nc"\n2,7,2,false,17+\n'
    )
    df = scan_records(read_records(spark, str(path)), str(tmp_path / "out")).drop(
        "record_id"
    )
    assert list(dict(df.dtypes).values()) == [
        "bigint",
        "bigint",
        "double",
        "boolean",
        "string",
    ]
    pd.testing.assert_frame_equal(df.orderBy("Id").toPandas(), pd.read_csv(path))


def test_scan_preserves_all_values_of_well_formed_records(spark, tmp_path):
    raw_rows = make_edge_case_tables()["catalog_csv"]
    records = [
        row
        for row in raw_rows
        if row["record_text"] and row["file_name"] != "headless.csv"
    ]
    data_dir = write_tables(tmp_path, {"catalog_csv": records})
    df = csv_scan(spark, data_dir)
    inferred_types = infer_csv_types(spark, data_dir).collect()
    rows = df.collect()
    assert df.columns == [*GAMES.columns, "record_id"]
    for name, _, data_type, n_missing, *n_present in inferred_types:
        assert dict(df.dtypes)[name] == data_type
        assert (
            sum(row[name] is None for row in rows)
            == n_missing
            == len(rows) - sum(n_present)
        )


def test_scan_handles_conflicting_column_names_without_data_loss(spark, tmp_path):
    header = (
        "a,,a,a.1,Tag_a,Tag_A,reason,file_name,record_id,fields,record_text,`x`.y,c0"
    )
    row = ",".join(map(str, range(13)))
    invalid_records = {"," * 13: "too_many_fields", '1,2"': "bad_quoting"}
    (tmp_path / "1.csv").write_text("\n".join([header, row, *invalid_records]))
    (tmp_path / "2.csv").write_text("new,reason\nyes,7")
    (tmp_path / "3.csv").write_text('broken"header\nlost')
    output_dir = str(tmp_path / "out")
    df = scan_records(read_records(spark, str(tmp_path / "*.csv")), output_dir)
    renamed_columns = ["a", "Unnamed: 1", "a.2", "a.1", "Tag_a", "Tag_A.1"]
    assert df.columns == [
        *renamed_columns,
        *header.split(",")[6:],
        "new",
        "record_id.1",
    ]
    second_row = (*[None] * 6, 7, *[None] * 6, "yes", 5)
    assert sorted(df.collect(), key=lambda row: row[-1]) == [
        (*range(13), None, 1),
        second_row,
    ]
    quarantine = VersionedFolder(spark, output_dir).current().read("quarantine")
    reasons = dict(quarantine.select("record_text", "reason").collect())
    assert reasons == invalid_records | {"lost": "no_header"}


def test_ingest_deduplicates_valid_records_and_quarantines_invalid(spark, tmp_path):
    def record(**values) -> str:
        values = {"windows": True, "mac": False, "linux": False} | values
        return csv_line([values.get(name) for name in GAMES.columns])

    invalid_records = {
        record(app_id=3) + '"x"y': "bad_quoting",
        record(app_id=3) + ",": "too_many_fields",
        record(app_id="NA"): "missing_app_id",
        record(app_id=3, mac=None): "missing_mac",
        record(app_id=1, required_age="17+"): "invalid_required_age",
    }
    raw_header = [
        "AppID",
        "Name",
        *[name.replace("_", " ").title() for name in GAMES.columns][2:],
    ]
    first = [
        ",".join(GAMES.columns),
        record(app_id=1, notes="old"),
        record(app_id=2, notes="a\nb"),
    ]
    second = [",".join(raw_header), record(app_id=1, notes="new"), *invalid_records]
    (tmp_path / "1.csv").write_text("\n".join(first))
    (tmp_path / "2.csv").write_text("\n".join(second))

    output_dir = str(tmp_path / "out")
    for _ in range(2):
        catalog = ingest_files(spark, str(tmp_path / "*.csv"), output_dir)
        assert sorted(catalog.select("app_id", "notes").collect()) == [
            (1, "new"),
            (2, "a\nb"),
        ]
    quarantine = VersionedFolder(spark, output_dir).current().read("quarantine")
    assert dict(quarantine.select("record_text", "reason").collect()) == invalid_records


def test_ingest_rejects_file_with_schema_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ",".join(name for name in GAMES.columns if name != "price")
    )
    with pytest.raises(SchemaError, match="a.csv"):
        ingest_files(spark, str(tmp_path / "a.csv"), str(tmp_path / "out"))


@pytest.mark.parametrize("last_tag", ["Tag_back\\slash \U0001f3b2", "Tag_two\r\nlines"])
def test_exported_features_round_trip_as_standard_csv(spark, tmp_path, last_tag):
    tags = [
        Feature(name, INDICATOR, "tags")
        for name in ("Tag_a", "Tag_A", 'Tag_"2.5D"', last_tag)
    ]
    space = FeatureSpace(
        [Feature("price", NUMERIC, "price"), *tags], {"price": ScaleParams(10.0, 2.0)}
    )
    rows = [
        (10, 3, [(0, 0.1 + 0.2), (2, 1.0)]),
        (20, 0, [(0, -1e10), (1, 1.0), (4, 1.0)]),
    ]
    df = spark.createDataFrame(
        rows, f"id bigint, class_code int, entries {ENTRIES_TYPE}"
    )
    write_feature_csv(df, space, "id", str(tmp_path / "out"))

    written_rows = []
    for path in (tmp_path / "out").glob("part-*"):
        with path.open(newline="") as csv_file:
            written_rows += csv.DictReader(csv_file)
    header = ["id", *space.names, "Estimated_owners"]
    assert sorted(written_rows, key=lambda row: row["id"]) == [
        dict(zip(header, ["10", "0.30000000000000004", "0", "1", "0", "0", "3"])),
        dict(zip(header, ["20", "-1.0E10", "1", "0", "0", "1", "0"])),
    ]
    records = read_records(spark, str(tmp_path / "out"))
    files = FeatureFiles.of(records, space, quoting=True, carried=["id"])
    reloaded_df = files.aligned(already_scaled=True).selectExpr("int(id)", "entries")
    assert dict(reloaded_df.collect()) == {key: entries for key, _, entries in rows}


def test_readers_see_only_committed_versions(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError):
        folder.current()
    with folder.publish() as version:
        version.write("rows", spark.range(1))
    with pytest.raises(KeyboardInterrupt), folder.publish() as version:
        version.write("rows", spark.range(2))
        raise KeyboardInterrupt
    assert folder.current().read("rows").count() == 1
    with folder.publish() as version:
        version.write("rows", spark.range(3))
    assert [(v.number, v.read("rows").count()) for v in folder.history()] == [
        (2, 3),
        (1, 1),
    ]
