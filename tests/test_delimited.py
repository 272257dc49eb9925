import random

import pytest

from batchload import (
    INTEGER,
    TEXT,
    Dialect,
    Layout,
    Schema,
    accept_files,
    accept_records,
    open_records,
    read_records,
)
from batchload.errors import SchemaError
from batchload.operators.deliveries import detect_header_drift, parse_positional_fields
from batchload.sources.delimited import PIPE_DIALECT
from batchload.storage import FileSystem, checkpoint, get_shared_folder
from tests.support import assert_rows, make_df, settings

# The malformed records in this file are synthetic test data.

HEADERLESS_DIALECT = Dialect(header=False)
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 100,
    "spark.sql.files.maxPartitionNum": 8,
}


def build_raw_lines_df(spark, **files):
    rows = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return make_df(spark, "file_id string, line_id bigint, raw_line string", *rows)


def format_csv_record(fields):
    def format_field(text):
        needs_quotes = text == "" or set(text or "") & set(',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text or ""

    return ",".join(map(format_field, fields))


def test_special_characters_round_trip_across_file_splits(spark, tmp_path):
    rng = random.Random(7)

    def generate_field():
        text = "".join(rng.choices('ab,"\n\n\r\\ é', k=rng.randrange(6)))
        return rng.choice([None, text, text, text * 40])

    rows = [[generate_field() for _ in range(3)] for _ in range(300)]
    (tmp_path / "a.csv").write_bytes(
        "".join(format_csv_record(row) + "\n" for row in rows).encode()
    )
    with settings(spark, SMALL_SPLITS_CONF):
        records = read_records(spark, str(tmp_path), HEADERLESS_DIALECT)
    accepted_df, rejected_df = accept_files(
        records, Layout(Schema.of_text(*"xyz"), HEADERLESS_DIALECT, "xyz")
    )
    assert rejected_df.isEmpty()
    assert [list(row[2:]) for row in accepted_df.orderBy("line_id").collect()] == rows


def test_unmatched_quote_affects_only_its_own_line(spark, tmp_path):
    records = [
        '1,"never closed',
        "2,plain",
        '3,"two\nlines"',
        '4,2" of snow',
        '5,2"',
        '6,"\n"',
    ]
    records += ["7," + "x" * 300, '8,"\n' + "y" * 300 + '\n"', '9,"open at the end']
    (tmp_path / "a.csv").write_text("".join(record + "\n" for record in records))
    with settings(spark, SMALL_SPLITS_CONF):
        actual_rows = (
            read_records(spark, str(tmp_path), HEADERLESS_DIALECT)
            .orderBy("line_id")
            .collect()
        )
    assert [row.raw_line for row in actual_rows] == records
    assert [row.line_id for row in actual_rows] == [1, 2, 3, 5, 6, 7, 9, 10, 13]


def test_reads_field_spanning_over_a_million_lines(spark, tmp_path):
    field = "a\n" * 1_000_001
    (tmp_path / "long.csv").write_text(f'"{field}"\nnext\n')
    records = checkpoint(read_records(spark, str(tmp_path), HEADERLESS_DIALECT))
    fields_df, rejected_df = parse_positional_fields(records, HEADERLESS_DIALECT)
    assert_rows(
        fields_df.select("line_id", "content"), [(1, field), (1_000_003, "next")]
    )
    assert rejected_df.isEmpty()


def test_open_records_cleans_up_staged_lines_on_exit(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a\nb\n")
    shared_dir = get_shared_folder(spark)

    def list_staging_dirs():
        return {
            name
            for name in FileSystem(spark, shared_dir).names(shared_dir)
            if name.startswith("l")
        }

    initial_dirs = list_staging_dirs()
    with open_records(spark, str(tmp_path)) as records:
        assert (records.count(), len(list_staging_dirs() - initial_dirs)) == (2, 1)
    assert list_staging_dirs() == initial_dirs


def test_custom_separator_quote_and_line_ending(spark, tmp_path):
    dialect = Dialect(separator="\t", quote="'", line_end="\r\n")
    (tmp_path / "a.tsv").write_bytes(b"a\tb\r\n'it''s\r\n\t'\t\"\r\n")
    records = read_records(spark, str(tmp_path), dialect)
    accepted_df, _ = accept_files(records, Layout(Schema.of_text("a", "b"), dialect))
    assert_rows(accepted_df.select("a", "b"), [("it's\r\n\t", '"')])


def test_parses_very_long_quoted_field(spark):
    text = 'say "hi", ' * 100_000
    fields_df, _ = parse_positional_fields(
        build_raw_lines_df(spark, a=[format_csv_record([text])]), HEADERLESS_DIALECT
    )
    assert fields_df.first().content == text


def test_parses_each_file_using_its_own_header(spark):
    records = build_raw_lines_df(
        spark,
        plain=["id,kind", "1, rain ", '2,""', "3", "4,fog,surplus"],
        shuffled=['kind,"id",kind', "first,5,last"],
        header_only=["id,kind"],
        other_case=["id,Kind", "6,x"],
        bad_value=["id,kind", "7,x", '"",x', "n/a,x"],
        bad_quote=["id,kind", "8,x", '9,"thin"ice'],
        bad_header=['id,ki"nd', "10,x"],
    )
    schema = Schema({"id": INTEGER, "label": TEXT, "kind": TEXT})
    accepted_df, rejected_df = accept_files(
        records, Layout(schema, renames={"kind": "label"})
    )
    assert_rows(
        accepted_df.select("id", "label", "kind"),
        [
            (1, " rain ", None),
            (2, "", None),
            (3, None, None),
            (4, "fog", None),
            (5, "last", None),
        ],
    )
    assert_rows(
        rejected_df,
        [
            ("other_case", 1, "missing_column", None, 2),
            ("bad_value", 3, "bad_value", "id", 2),
            ("bad_quote", 3, "broken_quoting", None, 1),
            ("bad_header", 1, "broken_quoting", None, 2),
        ],
    )


def test_explicit_column_names_enforce_field_count_including_header(spark):
    records = build_raw_lines_df(
        spark, good=["x,y", "1,2"], short=["x,y", "1"], wide_header=["x,y,z", "1,2"]
    )
    accepted_df, rejected_df = accept_files(
        records, Layout(Schema({"b": INTEGER}), names=["a", "b"])
    )
    assert_rows(accepted_df, [("good", 2, 2)])
    assert_rows(rejected_df.select("reason"), [("field_count",)] * 2)
    with pytest.raises(SchemaError):
        accept_files(
            records, Layout(Schema.of_text("b"), names=["a", "b"], renames={"x": "c"})
        )


def test_rejects_invalid_records_individually(spark):
    records = build_raw_lines_df(spark, a=["1|[NULL]", '2|""', "x|y", "3", '4|"', "|5"])
    schema = Schema({"id": INTEGER, "n": INTEGER})
    layout = Layout(
        schema, PIPE_DIALECT, ["id", "n"], null_texts=["", "[NULL]"], required=["id"]
    )
    accepted_df, rejected_df = accept_records(records, layout)
    assert_rows(accepted_df.select("id", "n"), [(1, None), (2, None)])
    assert_rows(
        rejected_df.select("raw_line", "reason", "bad_column"),
        [
            ("x|y", "bad_value", "id"),
            ("3", "field_count", None),
            ('4|"', "broken_quoting", None),
            ("|5", "bad_value", "id"),
        ],
    )


def test_detects_header_drift(spark):
    records = build_raw_lines_df(
        spark, same=["a,b,c"], broken=['a"'], drifted=["b,b,,a", "1", "2"]
    )
    assert_rows(
        detect_header_drift(records, ["a", "b", "c"]).drop("file_id"),
        [("a", "moved", 3, 2), ("", "extra", 2, 2), ("c", "missing", None, 2)],
    )
