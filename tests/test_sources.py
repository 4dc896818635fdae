"""Tests for reading declared sources and loading CSV seeds. All CSV content is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from tallyveil.errors import SourceError
from tallyveil.models import staging
from tallyveil.models.address import ADDRESS_SEED, load_archived_seed
from tallyveil.operators.frames import literal_frame as frame
from tallyveil.sources.csv_files import read_lines
from tallyveil.sources.loads import (
    split_into_load_batches,
    filter_by_load_time,
    read_loads,
)
from tallyveil.sources.seed import (
    Seed,
    infer_seed,
    load_seed,
    find_seed_rejects,
    seed_rows,
)
from tallyveil.sources.tables import Sources
from tests.support import to_multiset, get_physical_plan, to_tuples


def test_error_message_names_missing_source_or_column(spark, sources, tmp_path):
    with pytest.raises(SourceError, match="orders is missing"):
        Sources(spark, str(tmp_path)).read("orders")
    with pytest.raises(SourceError, match="unknown source 'parts'"):
        sources.read("parts")
    with pytest.raises(SourceError, match="n_name"):
        sources.relocated(nation=sources.path("region")).read("nation")


def test_extra_columns_are_ignored_unless_requested(sources):
    assert "o_comment" not in sources.read("orders").columns
    assert "o_comment" in sources.read("orders", "o_comment").columns


def test_timestamps_are_read_as_utc_regardless_of_session_timezone(sources, tmp_path):
    timestamp = lit("2024-03-01 00:30:00.000001Z").cast("timestamp")
    path = str(tmp_path / "orders")
    orders_df = sources.read("orders").limit(1)
    orders_df.withColumns(
        {"o_orderdate": timestamp, "loaded_at": timestamp}
    ).write.parquet(path)
    staged_df = staging.ORDERS.read(sources.relocated(orders=path), "loaded_at")
    assert to_tuples(staged_df.select("order_month", "loaded_at")) == [
        (date(2024, 3, 1), datetime(2024, 3, 1, 0, 30, 0, 1))
    ]


def test_each_row_is_in_exactly_one_batch(sources):
    orders_df = sources.read("orders")
    first, second, third = split_into_load_batches(
        orders_df, ["2024-01-01", "2023-01-01"]
    )
    assert to_multiset(first) + to_multiset(second) + to_multiset(third) == to_multiset(
        orders_df
    )
    assert third.agg(F.min("loaded_at")).first()[0] == datetime(2024, 1, 1)


@pytest.mark.parametrize("until", ["2024-03-10 03:00", None])
def test_read_loads_prunes_load_date_partitions(sources, tmp_path, until):
    orders_df = sources.read("orders")
    path = str(tmp_path / "orders")
    since = "2024-01-10 02:00"
    with_load_date_df = orders_df.withColumn("load_date", col("loaded_at").cast("date"))
    with_load_date_df.write.partitionBy("load_date").parquet(path)
    pruned_df = read_loads(sources.relocated(orders=path), "orders", since, until)
    assert to_multiset(pruned_df) == to_multiset(
        filter_by_load_time(orders_df, since, until)
    )
    assert (
        ">= 2024-01-10"
        in get_physical_plan(pruned_df)
        .partition("PartitionFilters")[2]
        .partition("]")[0]
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for name, line_ending in (("a.csv", "\n"), ("b.csv", "\r\n")):
        (tmp_path / name).write_bytes(
            line_ending.join(str(n) for n in range(1, 1501)).encode()
        )
    with read_lines(spark, str(tmp_path)) as lines_df:
        numbered_lines = to_tuples(
            lines_df.select("line_no", col("line_text").cast("long"))
        )
    assert sorted(numbered_lines) == [(n, n) for n in range(1, 1501) for _ in range(2)]


def test_load_seed_loads_valid_records_and_quarantines_invalid(spark, target, tmp_path):
    records = [
        "\ufeffid,code",
        "007,0042",
        '1,"open',
        "",
        '"2","a,""b"""',
        "x,1",
        "3",
        ", ",
    ]
    (tmp_path / "codes.csv").write_text("\n".join(records), encoding="utf-8")
    with read_lines(spark, str(tmp_path)) as lines_df:
        loaded_df = load_seed(
            lines_df, Seed("codes", {"id": "unsigned", "code": "string"}), target
        )
    assert set(to_tuples(loaded_df)) == {(7, "0042"), (2, 'a,"b"'), (None, " ")}
    assert sorted(
        to_tuples(target.area("quarantine").read("codes_rejects").drop("file_id"))
    ) == [
        (3, "bad_quoting", '1,"open'),
        (6, "bad_id", "x,1"),
        (7, "field_count", "3"),
    ]


def test_types_are_inferred_from_every_record_unless_overridden(
    spark, target, tmp_path
):
    records = ["id,house no.,late,blank", *["-1,007,5,"] * 500, "2,008,five,"]
    (tmp_path / "houses.csv").write_text("\n".join(records))
    with read_lines(spark, str(tmp_path)) as lines_df:
        seed = infer_seed(lines_df, "houses", {"house no.": "string"})
        assert list(seed.columns.values()) == ["bigint", "string", "string", "string"]
        assert (
            to_multiset(load_seed(lines_df, seed, target))[-1, "007", "5", None] == 500
        )
        with pytest.raises(SourceError, match="street"):
            infer_seed(lines_df, "houses", {"street": "string"})


def test_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,a")
    (tmp_path / "b.csv").write_text("name,id\nb,2")
    with read_lines(spark, str(tmp_path)) as lines_df, pytest.raises(
        SourceError, match="header"
    ):
        infer_seed(lines_df, "mixed", {})


def test_file_load_rejects_match_direct_archive_validation(sources, target):
    load_archived_seed(sources, target)
    quarantined_df = target.area("quarantine").read("raw_address_rejects")
    expected_df = find_seed_rejects(sources.read("address_csv_lines"), ADDRESS_SEED)
    assert (
        to_multiset(quarantined_df)
        == to_multiset(expected_df.withColumn("file_id", expr("string(file_id)")))
        != {}
    )


@pytest.mark.parametrize(
    ("kind", "fitting", "refused"),
    [
        (
            "decimal(4,2)",
            {
                "-0.5": Decimal("-0.5"),
                '"0099.990"': Decimal("99.99"),
                "7": Decimal(7),
                "": None,
            },
            ["100", "1.005", "1e1", ".", "1.", "-", " 1", "NaN"],
        ),
        (
            "boolean",
            {"true": True, '"FALSE"': False, '""': None},
            ["unknown", "1", "t", "true "],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2024-2-9", "2024", "2024-01-01 00:00"],
        ),
    ],
)
def test_declared_types_are_parsed_strictly(spark, kind, fitting, refused):
    seed = Seed("typed", {"code": "string", "value": kind})
    rows = [(1, n, f"007,{field}") for n, field in enumerate([*fitting, *refused], 2)]
    lines_df = frame(spark, rows, "file_id long, line_no long, line_text string")
    assert to_tuples(seed_rows(lines_df, seed)) == [
        ("007", value) for value in fitting.values()
    ]
    assert to_multiset(find_seed_rejects(lines_df, seed).select("reason")) == {
        ("bad_value",): len(refused)
    }


def test_seed_accepts_only_valid_calendar_dates(spark):
    date_expr = "format_string('%04d-%02d-%02d', year, id div 33, id % 33)"
    lines_df = (
        spark.range(14 * 33)
        .withColumn("year", explode(lit([1900, 2000, 2023, 2024])))
        .selectExpr("2 AS line_no", f"{date_expr} AS line_text")
    )
    valid_dates_df = lines_df.selectExpr("try_cast(line_text AS date)").dropna()
    assert to_multiset(
        seed_rows(lines_df, Seed("days", {"day": "date"}))
    ) == to_multiset(valid_dates_df)
    with pytest.raises(SourceError, match="double"):
        seed_rows(lines_df, Seed("days", {"day": "double"}))
