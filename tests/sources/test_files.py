import random
from contextlib import ExitStack
from datetime import date, datetime
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql.types import StructType

from tablecraft.session import settings
from tablecraft.sources.csv_files import (
    CsvLayout,
    import_csv,
    read_csv,
    write_csv,
    write_csv_file,
)
from tablecraft.sources.editions import Editions
from tablecraft.sources.word_lists import parse_word_lists, read_list_lines
from tablecraft.sources.workspace import get_shared_dir
from tests.support import assert_rows, make_df


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    # Synthetic values, deliberately built from tokens that tend to break CSV parsing.
    rng = random.Random(1)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "я",
        "😀",
        "0",
        "null",
        "\\N",
        "'",
        "\x00",
    ]
    texts = [
        None,
        "",
        "040001",
        *("".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(2000)),
    ]
    df = make_df(
        spark,
        list(zip(texts, reversed(texts))) + [(None, None)],
        "first string, last string",
    )
    assert_rows(write_csv(df, str(tmp_path / "texts")), df)


def test_csv_round_trip_preserves_typed_and_nested_values(spark, tmp_path):
    schema = "n long, x double, yes boolean, day date, at timestamp_ntz, pair struct<a int, b int>, tags array<string>"
    rows = [
        (
            2**62,
            0.1 + 0.2,
            False,
            date(2018, 3, 1),
            datetime(2018, 3, 1, 2, 3, 4, 567891),
            {"a": 1},
            ['a"b', None],
        ),
        (0, 1e-300, True, None, None, {}, []),
        (None,) * 7,
    ]
    df = make_df(spark, rows, schema)
    assert_rows(write_csv(df, str(tmp_path / "typed")), df)


def test_read_csv_handles_fallback_path_schema_inference_and_crlf(spark, tmp_path):
    (tmp_path / "second.csv").write_bytes(b'n,note\r\n1,"a, ""b"""\r\n2,\r\n')
    actual_df = read_csv(
        spark, [str(tmp_path / "first.csv"), str(tmp_path / "second.csv")]
    )
    assert actual_df.dtypes == [("n", "int"), ("note", "string")]
    assert_rows(actual_df, [(1, 'a, "b"'), (2, None)])
    with pytest.raises(FileNotFoundError):
        read_csv(spark, [str(tmp_path / "first.csv")])


def test_csv_type_mismatch_nulls_only_the_invalid_field(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("n,note\nmany,kept\n")
    assert_rows(
        read_csv(spark, str(tmp_path / "rows.csv"), "n int, note string"),
        [(None, "kept")],
    )


@pytest.mark.parametrize("encoding", ["utf-8", "latin-1"])
def test_parses_word_lists(spark, tmp_path, encoding):
    (tmp_path / "good.txt").write_bytes(
        "; a comment\r\n\r\nnaïve \r\nnaïve\nFirst-rate, truly\n".encode(encoding)
    )
    lines_df = read_list_lines(
        spark, {"positive": [str(tmp_path / "absent.txt"), str(tmp_path / "good.txt")]}
    )
    assert_rows(
        parse_word_lists(lines_df),
        [("positive", "naïve", 2), ("positive", "First-rate, truly", 1)],
    )


@pytest.mark.parametrize("sole_writer", [False, True])
def test_rerun_replaces_current_version_only_on_success(spark, tmp_path, sole_writer):
    output = Editions(spark, str(tmp_path), "numbers", sole_writer)
    assert output.read_table("rows", "id long").isEmpty()
    for row_count in (1, 2):
        with output.publish(f"load-{row_count}") as version:
            version.write_table("rows", spark.range(row_count))
            version.write_report("size", {"rows": row_count})
    with pytest.raises(KeyboardInterrupt), output.publish("load-3") as version:
        version.write_table("rows", spark.range(3))
        raise KeyboardInterrupt

    assert output.read_table("rows", "id long").count() == 2
    assert output.current().read_report("size") == {"rows": 2}
    assert [output.has(f"load-{row_count}") for row_count in (1, 2, 3)] == [
        True,
        True,
        False,
    ]
    with output.publish("load-3") as version:
        version.write_table("rows", spark.range(3))
    assert output.current().read_table("rows").count() == 3


def test_latest_csv_has_stable_path_and_older_versions_are_retained(spark, tmp_path):
    output = Editions(spark, str(tmp_path), "numbers")
    for row_count in (3, 2):
        with output.publish() as version:
            version.write_csv("ids", spark.range(row_count))
    with pytest.raises(OSError), output.publish() as version:
        version.write_csv("ids", spark.range(9))
        raise OSError("storage went away")
    assert_rows(
        duckdb.sql(
            f"SELECT id::INT FROM '{tmp_path}/numbers/latest/ids/*.csv'"
        ).fetchall(),
        [(0,), (1,)],
    )
    assert [
        read_csv(spark, version.csv_path("ids")).count()
        for version in output.complete()
    ] == [2, 3]


def test_publish_refuses_to_replace_user_created_latest_dir(spark, tmp_path):
    (tmp_path / "numbers/latest").mkdir(parents=True)
    with pytest.raises(FileExistsError), Editions(
        spark, str(tmp_path), "numbers"
    ).publish() as version:
        version.write_csv("ids", spark.range(1))


def test_overlapping_settings_contexts_can_exit_in_any_order(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(conf_key)
    first = ExitStack()
    second = ExitStack()
    first.enter_context(settings(spark, {conf_key: "11"}))
    second.enter_context(settings(spark, {conf_key: "22"}))
    first.close()
    assert spark.conf.get(conf_key) == "22"
    second.close()
    assert spark.conf.get(conf_key) == original_value


def test_sole_writer_resumes_from_existing_versions_without_relisting(
    spark, tmp_path, monkeypatch
):
    reader = Editions(spark, str(tmp_path), "numbers")
    with reader.publish("batch-0"):
        pass
    writer = Editions(spark, str(tmp_path), "numbers", sole_writer=True)
    with monkeypatch.context() as patch:
        patch.delattr("tablecraft.sources.files.child_names")
        with writer.publish("batch-1"):
            assert not writer.has("batch-1")
        assert [writer.has(f"batch-{batch_id}") for batch_id in range(3)] == [
            True,
            True,
            False,
        ]
    assert reader.current() == writer.current()
    assert reader.current().folder.endswith("00000002-batch-1")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"


def test_row_numbers_are_independent_of_input_splits(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "Number\n" + "".join(f"{number}\n" for number in range(1, 3001))
    )
    schema = StructType.fromDDL("position bigint, number bigint")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        df = import_csv(
            spark,
            str(tmp_path / "large.csv"),
            schema,
            CsvLayout(multiline=False),
            "position",
        )
    assert len(df.inputFiles()) > 5
    assert_rows(df, [(number, number) for number in range(1, 3001)])


def test_multiline_records_are_numbered_in_order_and_written_in_parallel(
    spark, tmp_path, as_if_large
):
    (tmp_path / "one.csv").write_text(
        "number,note\n" + "".join(f'{number},"a\nb"\n' for number in range(1, 501))
    )
    schema = StructType.fromDDL("position bigint, number bigint, note string")
    df = import_csv(spark, str(tmp_path / "one.csv"), schema, CsvLayout(), "position")
    assert len(df.inputFiles()) > 5
    assert_rows(df, [(number, number, "a\nb") for number in range(1, 501)])


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_parallel_parse_of_large_file_matches_single_task_parse(
    spark, tmp_path, line_end
):
    # Synthetic edge cases: stray quotes, fields that look like records, and a field spanning several input splits.
    notes = [
        '"a\nb"',
        '5" disk',
        '"x"",\n""y"',
        '"\n7,""\n\n"',
        '"half"way "',
        "",
        '""',
        " é\uffff\\ ",
        '"a\r\nb,"',
    ]
    notes = [*notes * 40, '"' + "1,2\n" * 2000 + '"', *["plain"] * 400, *notes * 20]
    records = [
        "number,note",
        *(f"{number},{note}" for number, note in enumerate(notes, 1)),
    ]
    input_dir = tmp_path / "own files"
    input_dir.mkdir()
    (input_dir / "b 1.csv").write_text(
        line_end.join([*records[:300], "", *records[300:]]), newline=""
    )
    for name in ("a.csv", "c.csv"):
        (input_dir / name).write_text(f"number,note\n0,{name}\n")
    schema = StructType.fromDDL("position bigint, number bigint, note string")
    unsplit_df = import_csv(spark, str(input_dir), schema, CsvLayout(), "position")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        split_df = import_csv(spark, str(input_dir), schema, CsvLayout(), "position")
    rows_per_split_df = (
        spark.read.parquet(*split_df.inputFiles()).groupBy("_file", "_start").count()
    )
    assert rows_per_split_df.filter("count > 150").isEmpty()
    assert_rows(split_df, unsplit_df)
    assert split_df.filter("position = number + 1").count() == len(notes) + 1


@pytest.mark.parametrize("count", [0, 500])
def test_sorted_partitions_merge_into_one_file_with_one_header(
    spark, tmp_path, as_if_large, count
):
    df = make_df(
        spark,
        [(number, "a\nb") for number in range(count)],
        "number bigint, note string",
    )
    write_csv_file(df.repartition(3).orderBy("number"), str(tmp_path / "one.csv"))
    expected = "number,note\n" + "".join(
        f'{number},"a\nb"\n' for number in range(count)
    )
    assert (tmp_path / "one.csv").read_text() == expected


def test_missing_header_error_names_the_column(spark, tmp_path):
    (tmp_path / "own.csv").write_text("cast\nA\n")
    with pytest.raises(
        ValueError, match="no header stands for actors; the file has cast"
    ):
        import_csv(
            spark,
            str(tmp_path / "own.csv"),
            StructType.fromDDL("id int, actors string"),
            CsvLayout(),
            "id",
        )
