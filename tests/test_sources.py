"""Tests for file and database sources: lossless round trips and atomic writes."""

import csv
import io
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, desc, spark_partition_id, when
from siltworks.sources import day_table
from siltworks.sources.csv_files import export_csv, read_csv
from siltworks.sources.day_table import Batch, DayPartitionedTable, KeyedTable
from siltworks.sources.files import Location, CommitLog
from siltworks.sources.jdbc import Database, configured_or_embedded
from siltworks.sources.tables import (
    publish_table,
    read_input,
    store_table,
    write_clustered,
)
from siltworks.sources.text_files import read_day_folders, read_lines
from tests.helpers import assert_rows, read_csv_records, create_df, collect_rows

EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    "\ttab",
    "a,b",
    'say "hi"',
    "line\nfeed",
    "re\rturn",
    "back\\slash",
    "#",
    "é青🎁",
]
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def make_failing_df(df):
    """Return a DataFrame that raises an error while it is being written."""
    return df.repartition(2).filter(
        assert_true(spark_partition_id() == 0, "stopped").isNull()
    )


def test_csv_export_matches_csv_module_byte_for_byte(spark, tmp_path):
    rows = [
        (text, n)
        for n, text in enumerate([*EDGE_CASE_STRINGS, "both\r\nends", "nul\0byte"])
    ]
    assert export_csv(
        create_df(rows, "text string, n int").coalesce(1), str(tmp_path / "out")
    ) == len(rows)
    expected = io.StringIO()
    csv.writer(expected).writerows([("text", "n"), *rows])
    assert [path.read_bytes() for path in (tmp_path / "out").glob("part-*")] == [
        expected.getvalue().encode()
    ]


def test_csv_export_writes_header_per_file_and_overwrites_previous_export(
    spark, at_scale, tmp_path
):
    output_dir = tmp_path / "out"
    assert export_csv(spark.range(100).orderBy(desc("id")), str(output_dir)) == 100
    files = list(output_dir.glob("part-*"))
    assert len(files) > 1 and all(
        path.read_bytes().startswith(b"id\r\n") for path in files
    )
    assert read_csv_records(output_dir) == [[str(n)] for n in reversed(range(100))]
    assert (
        export_csv(
            spark.range(0, 100, numPartitions=4).filter("id > 90"), str(output_dir)
        )
        == 9
    )
    assert all(
        path.read_bytes().startswith(b"id\r\n") for path in output_dir.glob("part-*")
    )
    assert (
        export_csv(spark.range(5).filter("id < 0").orderBy("id"), str(output_dir)) == 0
    )
    assert [path.read_bytes() for path in output_dir.glob("part-*")] == [b"id\r\n"]


def test_csv_round_trip_preserves_whitespace_and_line_breaks(spark, tmp_path):
    products = [
        (n, text, " Toys\r")
        for n, text in enumerate([*EDGE_CASE_STRINGS, "both\r\nends"])
    ]
    export_csv(create_df(products, "shop_products"), str(tmp_path / "out"))
    result_df = read_input(spark, "shop_products", str(tmp_path / "out"), "csv")
    assert_rows(
        result_df, [(n, text or None, category) for n, text, category in products]
    )


def test_csv_export_avoids_file_renames_and_scientific_notation(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Location, "move_to")
    export_csv(
        create_df(zip([12345678.9, -1e22, 0.00025, 2.5]), "amount double").coalesce(1),
        str(tmp_path / "out"),
    )
    assert read_csv_records(tmp_path / "out") == [
        ["12345678.9"],
        ["-10000000000000000000000.0"],
        ["0.00025"],
        ["2.5"],
    ]


def test_read_csv_matches_columns_by_name_and_fails_on_missing_required_column(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("price,id,note\n1.50,7,x\n")
    (tmp_path / "b.csv").write_text('\ufeffid,"price",user\r\n8,,3\r\n', newline="")
    scan = read_csv(
        spark, str(tmp_path), "id int, user int, price decimal(9,2)", optional=["user"]
    )
    assert_rows(scan.rows, [(7, None, Decimal("1.50")), (8, 3, None)])
    (tmp_path / "c.csv").write_text("id,Price\n9,1\n")
    with pytest.raises(ValueError, match="c.csv lacks price"):
        read_csv(spark, str(tmp_path), "id int, price decimal(9,2)")


def test_malformed_csv_records_are_quarantined_unchanged(
    spark, settings, at_scale, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "20",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    # Synthetic records, some deliberately malformed.
    valid = {
        '1,5" nail,': (1, '5" nail', None),
        '2,"a\r\n\n""b","c\n,"': (2, 'a\r\n\n"b', "c\n,"),
    }
    valid['3,"\n",x'] = (3, "\n", "x")
    malformed = {'"n/a",a,b': "bad_value"} | dict.fromkeys(
        ["4,a,1,299.00", '5,"cut\r\noff"', '6,a,"b'], "field_count"
    )
    records = ["product_id,product_name,category", *valid, "", *malformed]
    (tmp_path / "in.csv").write_text("\r\n".join(records), newline="")
    with pytest.raises(ValueError, match="4 malformed records"):
        read_input(spark, "shop_products", str(tmp_path / "in.csv"), "csv")
    valid_df = read_input(
        spark, "shop_products", str(tmp_path / "in.csv"), "csv", str(tmp_path / "bad")
    )
    assert_rows(valid_df, valid.values())
    assert_rows(
        spark.read.parquet(str(tmp_path / "bad")),
        [("in.csv", *reject) for reject in malformed.items()],
    )


def test_line_ids_are_stable_across_date_filters(spark, tmp_path):
    for name, text in {
        "2024-01-01/b": "3\n",
        "2024-01-01/a": "1\n2\n",
        "2024-01-02/a": "4\n",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    columns = ["line_id", "line_no", "line"]
    all_rows = sorted(collect_rows(read_lines(spark, str(tmp_path)).select(columns)))
    assert [row[1:] for row in all_rows] == [(1, "1"), (2, "2"), (1, "3"), (1, "4")]
    assert_rows(read_lines(spark, str(tmp_path), TUESDAY).select(columns), all_rows[3:])
    assert_rows(
        read_day_folders(spark, str(tmp_path), last_day=MONDAY).select(columns),
        all_rows[:3],
    )
    assert read_day_folders(spark, str(tmp_path), first_day=date(2025, 1, 1)).isEmpty()


def test_lines_are_numbered_in_order_across_splits(spark, settings, at_scale, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = [f" line {n}" if n % 7 else "" for n in range(90)]
    for day, name in [(MONDAY, "a b+c.jsonl"), (TUESDAY, "d.jsonl")]:
        (tmp_path / str(day)).mkdir()
        (tmp_path / str(day) / name).write_text("\r\n".join(lines), newline="")
    result_df = (
        read_lines(spark, str(tmp_path))
        .orderBy("line_id")
        .select("ingest_date", "line")
    )
    assert collect_rows(result_df) == [
        (day, line) for day in (MONDAY, TUESDAY) for line in lines
    ]
    assert_rows(
        read_lines(spark, str(tmp_path), MONDAY).select("file_name").distinct(),
        [("a b+c.jsonl",)],
    )


@pytest.mark.parametrize("write", [export_csv, store_table])
def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path, write):
    (tmp_path / "notes.csv").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.csv"):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.csv").read_text() == "keep me"


def test_failed_publish_leaves_no_table(spark, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        publish_table(make_failing_df(spark.range(10)), str(tmp_path / "table"))
    assert not (tmp_path / "table").exists()


def test_clustered_files_cover_narrow_key_ranges(spark, at_scale, tmp_path):
    df = spark.range(4000).select(
        "id", when(col("id") % 3 == 0, 0).otherwise(col("id") % 50).alias("kind")
    )
    write_clustered(df, str(tmp_path / "table"), ["kind"], ["id"])
    file_stats = [
        pq.read_metadata(path).row_group(0).column(1).statistics
        for path in (tmp_path / "table").glob("part-*")
    ]
    assert len(file_stats) == 8
    assert sum(stats.min <= 25 <= stats.max for stats in file_stats) <= 2
    assert sum(stats.min == 0 for stats in file_stats) >= 3


def test_commit_log_finds_latest_commit_and_rejects_overwrites(spark, tmp_path):
    commit_log = CommitLog(Location(spark, str(tmp_path / "markers")))
    for commit_id in range(1, 12):
        assert commit_log.last() == commit_id - 1
        commit_log[commit_id].publish_json({"é": commit_id})
    with pytest.raises(FileExistsError):
        commit_log[3].publish_json({})
    assert commit_log[3].read_json() == {"é": 3}


@pytest.fixture
def days(spark, tmp_path):
    table = DayPartitionedTable(spark, str(tmp_path), "key int, day date", col("day"))
    table.replace_days(
        create_df([(1, MONDAY), (2, MONDAY), (3, TUESDAY), (4, None)], table.schema),
        batch=Batch("load", 0),
    )
    return table


def test_upsert_writes_only_changes_and_can_move_rows_or_empty_partitions(
    spark, tmp_path
):
    schema = "key int, day date, value int"
    table = KeyedTable(spark, str(tmp_path), schema, col("day"), ["key"])
    table.upsert(
        create_df(
            [(1, MONDAY, 0), (2, MONDAY, 0), (3, TUESDAY, 0), (4, None, 0)], schema
        )
    )
    replaced_df = create_df([(3, TUESDAY, 0), (2, MONDAY, 0)], schema)
    table.upsert(create_df([(3, None, 1), (2, MONDAY, 1)], schema), removed=replaced_df)
    expected = [(1, MONDAY, 0), (2, MONDAY, 1), (3, None, 1), (4, None, 0)]
    assert_rows(table.read(), expected)
    assert_rows(table.read([TUESDAY, MONDAY]), expected[:2])
    assert table.changes.records().count() == 8
    assert table.changes.compact() == []
    assert_rows(table.changes.records().select("key", "day", "value"), expected)


def test_compaction_skips_clean_dirs_and_only_reports_stale_dirs_from_other_runs(
    days, monkeypatch
):
    monday_versions = days.versions()[MONDAY]
    monkeypatch.setattr(day_table, "_WRITTEN_HERE", {})
    days.replace_days(create_df([(5, TUESDAY)], days.schema))
    tuesday_versions = days.versions()[TUESDAY]
    stale_dirs = days.compact()
    assert {Path(path).parent.name for path in stale_dirs} == monday_versions and all(
        map(Path.exists, map(Path, stale_dirs))
    )
    assert_rows(days.read(), [(1, MONDAY), (2, MONDAY), (5, TUESDAY), (4, None)])
    commits = days.commits()
    assert (
        days.versions()[TUESDAY] == tuesday_versions
        and days.compact() == stale_dirs
        and days.commits() == commits
    )


def test_partition_is_auto_compacted_when_write_limit_is_exceeded(days, monkeypatch):
    monkeypatch.setattr(day_table, "_WRITES_PER_DAY", 2)
    for key, version_count in [(5, 2), (6, 1)]:
        days.append(create_df([(key, TUESDAY)], days.schema))
        assert len(days.versions()[TUESDAY]) == version_count
    assert_rows(days.read([TUESDAY]), [(3, TUESDAY), (5, TUESDAY), (6, TUESDAY)])


def test_failed_write_leaves_table_unchanged(days):
    original_rows = collect_rows(days.read())
    df = create_df([(n, MONDAY) for n in range(20)], days.schema)
    with pytest.raises(Exception, match="stopped"):
        days.replace_days(make_failing_df(df), [TUESDAY], Batch("load", 1))
    assert_rows(days.read(), original_rows)
    assert days.has_applied(Batch("load", 0)) and not days.has_applied(Batch("load", 1))


@pytest.fixture
def database(spark):
    with configured_or_embedded(spark) as db:
        yield db


def test_jdbc_read_partitioning_does_not_change_results(database):
    texts = [*EDGE_CASE_STRINGS, "long" * 10_000]
    rows = [
        (None, "no id"),
        (None, "no id"),
        *(((-3) ** (3 * n), text) for n, text in enumerate(texts)),
    ]
    with database.copies_of(
        {"texts": create_df(rows, "id bigint, text string")}
    ) as table_names:
        assert_rows(database.read_table(table_names["texts"]), rows)
        assert_rows(
            replace(database, connections=5).read_table(
                table_names["texts"], split_by="id"
            ),
            rows,
        )
        query = f'SELECT "id" AS "key" FROM "{table_names["texts"]}" WHERE "id" = 1'
        assert_rows(database.read_query(query, split_by="key").select("key"), [(1,)])


def test_jdbc_settings_are_read_from_session_config(spark, settings):
    with pytest.raises(RuntimeError, match="spark.siltworks.jdbc.url"):
        Database.configured(spark)
    # Dummy credentials; no connection is opened with them.
    options = {
        "url": "jdbc:postgresql://db.invalid/shop",
        "user": "tester",
        "password": "not-real",
        "connections": "3",
    }
    settings({f"spark.siltworks.jdbc.{name}": value for name, value in options.items()})
    with configured_or_embedded(spark) as db:
        assert (db.url, db.properties["user"], db.connections) == (
            options["url"],
            "tester",
            3,
        )
        assert "not-real" not in repr(db)
