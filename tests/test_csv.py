import random
from collections import defaultdict
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallywing.functions.csv_fields import Dialect
from tallywing.plans import deliveries, queries, steps
from tallywing.plans.csv_loads import load_csv, load_csv_by_name, load_declared_csv
from tallywing.sources import csv_reader, csv_schema
from tallywing.sources.datasets import OBSERVATION_COLUMNS
from tests import plain_csv
from tests.helpers import assert_rows, collect_rows, table, build_zip


@pytest.fixture
def listed(spark, tmp_path_factory):
    """Return a factory that writes each argument to a separate CSV file and returns the file listing."""

    def write_csv_files(*contents):
        csv_dir = tmp_path_factory.mktemp("csv")
        for index, content in enumerate(contents):
            (csv_dir / f"{index:04d}.csv").write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        return csv_reader.list_csv_files(spark, [str(csv_dir)])

    return write_csv_files


@pytest.mark.parametrize(
    ("block_size", "dialect"),
    [
        *((size, Dialect()) for size in (1, 7, 40, csv_reader.BLOCK_SIZE)),
        (9, Dialect("|", header=False)),
    ],
)
def test_parser_matches_reference_on_random_input(listed, block_size, dialect):
    rng = random.Random(block_size)
    # Fuzz input: delimiters, quotes and invalid UTF-8 in random order.
    fragments = [
        b'"',
        b'"',
        b'""',
        b",",
        b",",
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"a",
        b" ",
        b"\\",
        b"\0",
        "é😀".encode(),
        b"\xe2\x82",
    ]
    contents = [
        rng.choice([b"", b"\xef\xbb\xbf"]) + b"".join(rng.choices(fragments, k=size))
        for size in range(1, 150)
    ]
    contents += [
        b"\xef\xbb\xbf",
        b"\n\r\n\n",
        b'"h\n\n\n1",h2\n1,2',
        b'a,b\n1,"never closed\n2,3\n',
    ]

    parsed = defaultdict(list)
    files = listed(
        *(text.replace(b",", dialect.delimiter.encode()) for text in contents)
    )
    for row in (
        csv_reader.read_records(files, block_size, dialect)
        .orderBy(*csv_reader.RECORD_ORDER)
        .collect()
    ):
        fields = [
            field.replace(dialect.delimiter, ",") or None for field in row.fields or []
        ]
        parsed[row.position].append((row.kind, fields))

    for position, content in enumerate(contents, start=1):
        header, *body = plain_csv.parse_csv(content) or [[]]
        body = body if dialect.header else plain_csv.parse_csv(content)
        record_kinds = [
            "record" if len(record) == len(header) else "malformed" for record in body
        ]
        assert parsed[position] == [
            ("header", header),
            *zip(record_kinds, body),
        ], content


def test_block_probe_scans_only_from_last_closing_quote(tmp_path, monkeypatch):
    def spy_ends_in_quotes(lines, *args, **kwargs):
        scan_sizes.append(len(lines))
        return ends_in_quotes(lines, *args, **kwargs)

    scan_sizes = []
    ends_in_quotes = csv_reader._ends_in_quotes
    (tmp_path / "rows.csv").write_bytes(
        b"a,b,c\n" + b'"x ""y""","",1\n' * 1000 + b'"z","never\nclosed\n'
    )
    monkeypatch.setattr(csv_reader, "_ends_in_quotes", spy_ends_in_quotes)
    (probe,) = csv_reader._probe_block(
        Dialect(), 1 << 20, str(tmp_path / "rows.csv"), 0
    )
    assert (probe["exit_outside"], probe["exit_inside"]) == (1, 1)
    assert sum(scan_sizes) < 100


@pytest.mark.parametrize("dialect", [Dialect(), Dialect("]"), Dialect("\t")])
def test_quote_exit_states_match_full_block_scan(dialect):
    for size in range(8):
        for block in map(
            bytes, product(f'"a\n{dialect.delimiter}'.encode(), repeat=size)
        ):
            expected = tuple(
                csv_reader._ends_in_quotes(block, dialect, in_quotes)
                for in_quotes in (False, True)
            )
            assert csv_reader._quote_exit_states(block, dialect) == expected, block


def test_large_file_with_quoted_newlines_is_read_in_multiple_partitions(listed):
    long_note = 'line "one"\n' * 50_000
    lines = (f'{row_id},"a\nb,{row_id}"\n' for row_id in range(20_000))
    content = "id,note\n" + "".join(lines) + '-1,"' + long_note.replace('"', '""') + '"'
    records_df = csv_reader.read_records(listed(content), 10_000).filter(
        csv_reader.is_kind("record")
    )
    rows = collect_rows(
        records_df.select(
            F.spark_partition_id(), F.col("fields")[0], F.col("fields")[1]
        )
    )
    assert len({row[0] for row in rows}) > 1
    assert_rows(
        (row[1:] for row in rows),
        [(str(row_id), f"a\nb,{row_id}") for row_id in range(20_000)]
        + [("-1", long_note)],
    )


def test_type_inference_samples_first_well_formed_records_across_blocks(listed):
    content = (
        "a,b,c\n"
        + "bad\n1,,2020-01-01\n" * 3
        + "2.5,x,2020-01-01 10:00:00\nNA,y,\nNA,z,\n"
    )
    columns_df = csv_schema.infer_types_from_sample(
        csv_reader.read_records(listed(content), 16), sample_size=3
    )
    assert_rows(
        columns_df.drop("archive_id", "position"),
        [(1, "a", "bigint", 3), (2, "b", "string", 0), (3, "c", "date", 1)],
    )


def test_reconcile_schemas_widens_types_and_reports_drift(listed):
    files = listed(
        "n,d,,e\n1,2020-01-01,yes,\n",
        "N,day,,e\n1.5,2020-01-01 10:00:00,1,\n",
        "n,d,x,e\n,,,\n",
        "n\n1\n",
        "\n",
    )
    columns_df = csv_schema.infer_column_types(csv_reader.read_records(files))
    assert_rows(
        csv_schema.reconcile_schemas(columns_df, F.lit("t"), csv_reader.FILE_KEY).drop(
            "target"
        ),
        [
            (1, "n", "double", 3, 1, 0),
            (2, "d", "timestamp", 3, 1, 1),
            (3, None, "string", 3, 1, 1),
            (4, "e", "string", 3, 1, 0),
        ],
    )


def test_load_unions_files_by_position_and_widens_types(warehouse, listed):
    files = listed(
        "count,a.b,,COUNT,seen\n1,007,yes,1,2020-01-01\nshort\n",
        "v,w,x,y,z\n2,8,F,1.5,2020-01-02\nNA,9,,,\n",
        "too,narrow\n1,2\n",
        "only,a,header,in,here",
    )
    load_csv(warehouse, "stacked", files, description="A test")

    loaded_df = warehouse.read("stacked")
    assert loaded_df.dtypes == [
        ("count", "string"),
        ("a.b", "string"),
        ("column_3", "boolean"),
        ("COUNT_4", "double"),
        ("seen", "date"),
    ]
    assert_rows(
        loaded_df,
        [
            ("1", "007", True, 1.0, date(2020, 1, 1)),
            ("2", "8", False, 1.5, date(2020, 1, 2)),
            ("NA", "9", None, None, None),
        ],
    )
    report_df = warehouse.read("stacked_files").select(
        "position", "accepted", "num_records", "num_malformed", F.get("types", 0)
    )
    assert_rows(
        report_df.filter("accepted"),
        [
            (1, True, 1, 1, "bigint"),
            (2, True, 2, 0, "string"),
            (4, True, 0, 0, "string"),
        ],
    )
    assert_rows(report_df.filter("NOT accepted").select("position"), [(3,)])
    assert_rows(
        warehouse.read("stacked_malformed").select("position", "raw_text"),
        [(1, "short")],
    )
    metadata = warehouse.notes("stacked")
    assert (
        metadata["num_rows"],
        metadata["column_count"],
        metadata["num_source_files"],
        metadata["description"],
    ) == (3, 5, 3, "A test")


def test_type_mismatch_outside_sample_fails_load_and_preserves_existing_table(
    warehouse, listed
):
    load_csv(warehouse, "counts", listed("n\n1\n2\n3\n"), sample_size=2)
    with pytest.raises(Exception, match="Column n is of type bigint, but holds: NA"):
        load_csv(warehouse, "counts", listed("n\n4\n5\nNA\n"), sample_size=2)
    assert_rows(warehouse.read("counts"), [(1,), (2,), (3,)])


@pytest.mark.parametrize(
    ("content", "message"),
    [
        ("a,b\n1.5,x\n", "holds: 1.5"),
        ("a,b\n1\n", "has 2 columns"),
        ("a\n1\n", "has 2 columns"),
    ],
)
def test_load_declared_csv_fails_on_schema_mismatch(
    warehouse, listed, content, message
):
    with pytest.raises(Exception, match=message):
        load_declared_csv(warehouse, "strict", listed(content), "a bigint, b string")
    assert not warehouse.exists("strict")


def test_load_delivery_preserves_raw_text_of_string_columns_stored_as_numeric(
    spark, warehouse
):
    content = build_zip(
        (
            "sites.csv",
            "a,b,c,d,e,f,g,h,i,j\nL1,P1,1,2.0,1.010,YES,12,2020-05-01,10,yes\n",
        )
    )
    archives_df = table(
        spark, "zip_archives", {"archive_id": 1, "dataset": "sites", "content": content}
    )
    loaded_df = deliveries.load_delivery(warehouse, archives_df, deliveries.SITES)
    assert_rows(
        loaded_df,
        [
            (
                "L1",
                "P1",
                "1",
                "2.0",
                "1.010",
                True,
                12.0,
                datetime(2020, 5, 1),
                "10",
                "yes",
            )
        ],
    )
    assert_rows(
        warehouse.read("sites"),
        [("L1", "P1", 1, 2.0, 1.01, True, 12, date(2020, 5, 1), 10, True)],
    )


def test_reload_reads_zips_from_directories_and_fails_on_unreadable_archive(
    warehouse, tmp_path
):
    text = (
        ",".join(OBSERVATION_COLUMNS)
        + '\n" a,""b""\n",007,NA,,1.0E-4,-inf,é,2020,2,30,q, 4,0,\n'
    )
    for name in ("early", "late"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part 1.ZIP").write_bytes(build_zip(("rows.csv", text)))
    expected = [
        (
            ' a,"b"\n',
            "007",
            "NA",
            None,
            0.0001,
            float("-inf"),
            "é",
            2020,
            2,
            30,
            "q",
            " 4",
            0,
            None,
        )
    ] * 2
    assert_rows(
        deliveries.reload_birds(
            warehouse, str(tmp_path / "early"), str(tmp_path / "late")
        ),
        expected,
    )
    assert warehouse.notes("birds")["num_source_files"] == 2

    (tmp_path / "late" / "cut.zip").write_bytes(build_zip(("rows.csv", text))[:50])
    with pytest.raises(ValueError, match="unreadable"):
        deliveries.reload_birds(warehouse, str(tmp_path))
    assert_rows(warehouse.read("birds"), expected)


def test_sample_archive_record_counts_match_reference(spark, data_dir, warehouse):
    expected = [
        (
            *file[:3],
            len(file.header),
            len(file.records),
            len(file.malformed),
            sum(row.count(None) for row in file.records),
        )
        for file in plain_csv.read_csv_files(data_dir)
    ]
    assert_rows(queries.csv_record_check(spark, data_dir, warehouse), expected)
    quarantined = collect_rows(
        warehouse.read("malformed_records").select("archive_id", "position", "raw_text")
    )
    malformed = [
        (*file[:2], record)
        for file in plain_csv.read_csv_files(data_dir)
        for record in file.malformed
    ]
    assert_rows(
        [
            (*file_key, *plain_csv.parse_csv(text.encode()))
            for *file_key, text in quarantined
        ],
        malformed,
    )
    assert malformed


def test_load_unions_files_by_name_and_keeps_all_columns(listed, warehouse):
    files = listed(
        "N,x.y,CODE\n1,a,007\nshort\n", "key,n,n,\n7,NA,3,b\n", "n\n5\n", "\n"
    )
    load_csv_by_name(warehouse, "t", files, {"code": "string", "n": "bigint"})
    assert warehouse.read("t").columns == ["code", "n", "column_4", "n_3", "x.y"]
    expected = [
        ("007", 1, None, None, "a"),
        ("7", None, "b", "3", None),
        (None, 5, None, None, None),
    ]
    assert_rows(warehouse.catalog.read("t"), expected)
    missing_columns_df = warehouse.read("t_files").select("position", "lacking")
    assert_rows(
        missing_columns_df, [(1, []), (2, ["code"]), (3, ["code"]), (4, ["code", "n"])]
    )


def test_load_declared_csv_without_header_quarantines_malformed_first_record(
    listed, warehouse
):
    files = listed('oops\n" a\tb"\t2023-03-12 02:30:00.000001\n')
    load_declared_csv(
        warehouse,
        "t",
        files,
        "text string, at timestamp_ntz",
        "",
        Dialect("\t", False),
        quarantine=True,
    )
    assert_rows(warehouse.read("t"), [(" a\tb", datetime(2023, 3, 12, 2, 30, 0, 1))])
    assert_rows(warehouse.read("t_malformed").select("raw_text"), [("oops",)])


def test_sample_archive_column_types_match_reference(spark, data_dir):
    expected_full, expected_sampled = [], []
    for file in plain_csv.read_csv_files(data_dir):
        for index, name in enumerate(file.header):
            values = file.values(index)
            expected_full.append(
                (*file[:2], index + 1, name, plain_csv.infer_type(values), len(values))
            )
            dtype = plain_csv.infer_type(
                file._replace(records=file.records[:100]).values(index)
            )
            expected_sampled.append(
                (
                    *file[:2],
                    index + 1,
                    name,
                    dtype,
                    sum(plain_csv.convert(value, dtype) is None for value in values),
                )
            )
    assert_rows(queries.csv_scan_full(spark, data_dir), expected_full)
    assert_rows(queries.csv_scan_sampled(spark, data_dir), expected_sampled)


def test_sample_archive_reconciled_schemas_match_reference(spark, data_dir):
    files_by_target, expected = defaultdict(list), []
    for file in sorted(
        plain_csv.read_csv_files(data_dir), key=lambda file: (file.dataset, *file[:2])
    ):
        files_by_target[
            "birds" if file.dataset.startswith("checklist") else file.dataset
        ] += ([file] if file.header else [])
    for target, files in files_by_target.items():
        accepted = [file for file in files if len(file.header) == len(files[0].header)]
        for index, name in enumerate(files[0].header):
            dtype = plain_csv.infer_type(
                [value for file in accepted for value in file.values(index)]
            )
            num_renamed = sum(
                (file.header[index] or "").lower() != (name or "").lower()
                for file in accepted
            )
            expected.append(
                (
                    target,
                    index + 1,
                    name,
                    dtype,
                    len(accepted),
                    len(files) - len(accepted),
                    num_renamed,
                )
            )
    assert_rows(queries.csv_schema_reconcile(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "delivery"),
    [
        (queries.species_load, deliveries.SPECIES),
        (queries.sites_load, deliveries.SITES),
        (queries.birds_combine, deliveries.BIRDS),
    ],
)
def test_sample_archive_loads_match_reference(spark, data_dir, job, delivery):
    assert_rows(
        job(spark, data_dir),
        plain_csv.read_rows_by_position(
            data_dir, delivery.datasets, delivery.columns.values()
        ),
    )


@pytest.mark.parametrize(
    ("job", "delivery"),
    [
        (steps.sites_as_detected, deliveries.SITES),
        (steps.birds_as_detected, deliveries.BIRDS),
    ],
)
def test_loads_with_inferred_schema_match_reference(spark, data_dir, job, delivery):
    header = min(
        file
        for file in plain_csv.read_csv_files(data_dir)
        if file.dataset in delivery.datasets
    ).header
    raw_rows = plain_csv.read_rows_by_position(
        data_dir, delivery.datasets, ["string"] * len(header)
    )
    dtypes = [
        plain_csv.infer_type([value for value in column if value])
        for column in zip(*raw_rows)
    ]
    loaded_df = job(spark, data_dir)
    assert loaded_df.columns == header
    assert_rows(
        loaded_df, plain_csv.read_rows_by_position(data_dir, delivery.datasets, dtypes)
    )
