import csv
import gzip
import io
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from statlas.errors import MissingInputError
from statlas.jobs import csv_deliveries, handover, indicator_tables
from statlas.plans import ingest
from statlas.schema import SURVEY_FIELDS
from statlas.sources.csv_files import export_csv, read_csv, write_csv
from statlas.sources.csv_lines import read_lines
from statlas.sources.tables import read_table
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    read_csv_records,
    collect_rows,
    run_sql,
)
from tests.sample_data import csv_line, make_line_rows


@pytest.mark.parametrize("quote_all", [False, True])
def test_export_round_trips_strings_and_numbers(table, tmp_path, quote_all):
    # Generate random synthetic strings from characters that CSV readers treat specially.
    rng, alphabet = random.Random(3), 'a ,"\\\n\r\t#\0\ufeff\u2028é😀'
    numbers = [
        0.1,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        float("inf"),
        float("-inf"),
        None,
    ]

    def random_text() -> str | None:
        return "".join(rng.choices(alphabet, k=rng.randrange(6))) or None

    rows = [
        (random_text(), rng.choice(numbers), random_text()) for _ in range(3000)
    ] + [(None, None, None), ("NA", 1.0, "null")]
    exported_df = export_csv(
        table("a string, b double, c string", *rows), str(tmp_path), quote_all=quote_all
    )
    assert sorted(map(repr, collect_rows(exported_df))) == sorted(map(repr, rows))
    assert sorted((a, c) for a, _, c in read_csv_records(tmp_path)) == sorted(
        (a or "", c or "") for a, _, c in rows
    )


@pytest.mark.parametrize(
    ("quote_all", "text"),
    [
        (False, 'a,b,c\n"say ""hi""",1.5, x \n,,\n'),
        (True, '"a","b","c"\n"say ""hi""","1.5"," x "\n"","",""\n'),
    ],
)
def test_write_csv_overwrites_existing_output(table, tmp_path, caplog, quote_all, text):
    write_csv(table("old int", [1]), str(tmp_path))
    df = table(
        "a string, b double, c string",
        ('say "hi"', 1.5, " x "),
        ("", float("nan"), None),
    )
    with caplog.at_level("INFO", "statlas"):
        write_csv(df.coalesce(1), str(tmp_path), quote_all=quote_all)
    assert [path.read_text() for path in tmp_path.glob("part-*")] == [text]
    assert "2 rows and 3 columns" in caplog.text


@pytest.mark.parametrize("name", ["indicators_long", "indicators_in_scope"])
def test_long_format_output_is_gzipped_with_identical_content(
    spark, odd_dir, tmp_path, name
):
    job = getattr(indicator_tables, name)
    output_dir = tmp_path / name
    df = job(spark, odd_dir, str(tmp_path))
    compressed = [path.read_bytes() for path in output_dir.glob("part-*")]
    decompressed = sorted(map(gzip.decompress, compressed))
    assert sum(map(len, compressed)) < sum(map(len, decompressed)) / 3
    assert all(
        content.startswith(b'"country_name","country_code",')
        for content in decompressed
    )
    assert_matches_sql(read_csv(spark, str(output_dir), df.schema), odd_dir, name)
    assert (
        read_lines(spark, str(output_dir), multi_line=True).where("line_no > 1").count()
        == df.count()
    )

    job(spark, odd_dir, str(tmp_path), compression="none")
    assert (
        sorted(path.read_bytes() for path in output_dir.glob("part-*")) == decompressed
    )


def test_read_csv_infers_types_or_enforces_explicit_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'name,year,share\r\n"Rim, East",2015,0.5\r\n')
    assert_rows(read_csv(spark, str(tmp_path)), [("Rim, East", 2015, 0.5)])
    with pytest.raises(
        SparkRuntimeException, match="share must be of type int, but holds 0.5"
    ):
        read_csv(spark, str(tmp_path), "name string, year int, share int").collect()
    for schema in (
        "name double, year int, share double",
        "year string, name int, share double",
    ):
        with pytest.raises(Py4JJavaError):
            read_csv(spark, str(tmp_path), schema).collect()


@pytest.mark.parametrize("schema", [None, "code string, year int, gdp double"])
def test_na_and_nan_parse_as_null_in_numeric_columns_only(spark, tmp_path, schema):
    (tmp_path / "a.csv").write_text(
        'code,year,gdp\nNA,NA,NaN\nNaN,NaN,"NA"\n,,\nB,2015,1.5\n'
    )
    expected = [
        ("NA", None, None),
        ("NaN", None, None),
        (None, None, None),
        ("B", 2015, 1.5),
    ]
    assert_rows(read_csv(spark, str(tmp_path), schema), expected)


def test_file_of_single_line_records_is_split_across_partitions(
    spark, settings, tmp_path
):
    (tmp_path / "a.csv").write_text("\n".join(map(str, ["n", *range(2000)])))
    with settings({"spark.sql.files.maxPartitionBytes": "1500"}):
        rows = (
            read_csv(spark, str(tmp_path), multi_line=False)
            .selectExpr("n", "spark_partition_id()")
            .collect()
        )
    assert (
        sorted(n for n, _ in rows) == list(range(2000))
        and len({partition_id for _, partition_id in rows}) > 4
    )


def test_nested_and_same_named_files_keep_own_headers_and_line_numbers(spark, tmp_path):
    year_by_file = {
        "a.csv": 2011,
        "late/b.csv": 2012,
        "d=1/x.csv": 2013,
        "d=2/x.csv": 2014,
        "d=2/é +/x.csv": 2015,
    }
    for name, year in year_by_file.items():
        path = tmp_path / "indicator_csv" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"name,code,label,indicator,{year}\na,A,b,B,1.5\n")
    result_df = csv_deliveries.read_indicator_csv(spark, str(tmp_path)).select(
        "file_name", "line_no", "year"
    )
    assert_rows(result_df, [(name, 2, year) for name, year in year_by_file.items()])
    assert read_lines(spark, path).first().file_name == "x.csv"


def test_multi_line_record_boundaries_match_python_csv_reader(
    spark, settings, tmp_path
):
    # The input is random synthetic text.
    text = (
        "".join(random.Random(0).choices(["a", ",", '"', '""', "\n", "\r\n"], k=6000))
        + "a"
    )
    (tmp_path / "a.csv").write_text(text, newline="")
    lines = text.split("\n")
    reader = csv.reader(io.StringIO(text, newline=""))
    ends = [reader.line_num for _ in reader]
    expected = [
        (start + 1, "\n".join(lines[start:end]).removesuffix("\r"))
        for start, end in zip([0, *ends], ends)
    ]
    with settings({"spark.sql.files.maxPartitionBytes": "1500"}):
        assert_rows(
            read_lines(spark, tmp_path, multi_line=True).drop("file_name"), expected
        )


def test_load_csv_merges_schemas_and_infers_types(spark, tmp_path):
    # Both input files are synthetic.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        'Code,n.1,,code\nNA,1,TRUE,x\n"two\nlines",NA,,y\nshort\n'
    )
    (tmp_path / "in" / "b.csv").write_text("extra,N.1\n7,2.5\n")
    handover.load_csv(
        spark, str(tmp_path / "in"), "mixed", str(tmp_path / "out"), multi_line=True
    )
    loaded_df = spark.table("mixed")
    assert loaded_df.dtypes == [
        ("Code", "string"),
        ("n.1", "double"),
        ("column2", "boolean"),
        ("extra", "bigint"),
    ]
    assert_rows(
        loaded_df,
        [
            ("NA", 1.0, True, None),
            ("two\nlines", None, None, None),
            (None, 2.5, None, 7),
        ],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "rejected_mixed")),
        [("a.csv", 5, "bad_shape", "short")],
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, settings, tmp_path):
    files = {
        "é +%20.csv": [f"line {n}" if n % 7 else "" for n in range(1, 2001)],
        "b.csv": ["head", "lone\rreturn"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines), newline="")
    with settings({"spark.sql.files.maxPartitionBytes": "1500"}):
        result_df = read_lines(spark, tmp_path)
    assert_rows(
        result_df,
        [
            (name, n, line)
            for name, lines in files.items()
            for n, line in enumerate(lines, 1)
        ],
    )


@pytest.mark.parametrize(
    ("delivery", "source"), [("survey_csv", "surveys"), ("indicator_csv", "indicators")]
)
def test_csv_directory_and_lines_table_produce_same_rows(
    spark, medium_dir, tmp_path, delivery, source
):
    (tmp_path / delivery).mkdir()
    lines_pdf = (
        read_table(spark, medium_dir, f"{delivery}_lines")
        .toPandas()
        .sort_values("line_no")
    )
    for name, lines in lines_pdf.groupby("file_name")["line_text"]:
        (tmp_path / delivery / name).write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    job = f"read_{delivery}"
    assert_matches_sql(
        getattr(csv_deliveries, job)(spark, str(tmp_path), str(tmp_path / "out")),
        medium_dir,
        job,
    )
    expected_rejected = [
        row[1:]
        for row in collect_rows(run_sql(medium_dir, "csv_rejected_lines"))
        if row[0] == source
    ]
    assert expected_rejected
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / f"rejected_{source}")),
        expected_rejected,
    )


def test_missing_input_error_includes_input_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="survey_csv"):
        csv_deliveries.read_survey_csv(spark, str(tmp_path))


def test_parse_surveys_resolves_columns_by_header(table):
    # The input lines are synthetic.
    survey = {"country_code": "A", "gini": 0.5, "median": "n/a"}
    header = ["median", *reversed(SURVEY_FIELDS)]
    files = {
        "reordered.csv": [
            csv_line(header),
            csv_line(map(survey.get, header)),
            csv_line(map(survey.get, header[1:])),
        ],
        "no region name.csv": [
            csv_line(header[:-1]),
            csv_line(map(survey.get, header[:-1])),
        ],
    }
    lines_df = table(
        "id bigint, file_name string, line_no int, line_text string",
        *map(dict.values, make_line_rows(files)),
    )
    valid_df, rejected_df = ingest.parse_surveys(lines_df, by_header=True)
    assert_rows(valid_df, [("reordered.csv", 2, *map(survey.get, SURVEY_FIELDS))])
    assert_rows(
        rejected_df.drop("line_text"),
        [("reordered.csv", 3, "bad_shape"), ("no region name.csv", 2, "bad_shape")],
    )
