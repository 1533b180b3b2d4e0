import pytest

from statlas import cli
from statlas.jobs.registry import JOBS
from statlas.schema import SURVEY_FIELDS
from tests.comparison import assert_rows, collect_rows, run_sql
from tests.sample_data import csv_line, make_surveys


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_accepts_parameters_as_cli_options(spark, odd_dir, tmp_path):
    cli.main(
        [
            "--save",
            str(tmp_path / "leaders"),
            "decile_ratio_leaders",
            odd_dir,
            "--k",
            "3",
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "leaders")),
        collect_rows(run_sql(odd_dir, "decile_ratio_leaders"))[:3],
    )


@pytest.mark.usefixtures("spark")
def test_rebuild_makes_modified_and_new_nested_files_queryable(tmp_path, capsys):
    # The input files are synthetic.
    survey_csv = tmp_path / "surveys.csv"
    indicator_csv = tmp_path / "indicators"
    output_dir = str(tmp_path / "out")
    (survey,) = make_surveys({"country_code": "A"})
    survey_csv.write_text(
        f"{csv_line(SURVEY_FIELDS)}\n{csv_line(map(survey.get, SURVEY_FIELDS))}\n"
    )
    (indicator_csv / "late").mkdir(parents=True)
    for file_name, year, gdp in [
        ("a.csv", 2015, "12.5"),
        ("a.csv", 2015, "987.25"),
        ("late/a.csv", 2016, "44.75"),
    ]:
        (indicator_csv / file_name).write_text(
            f"Country Name,Country Code,Indicator Name,Indicator Code,{year}\na,A,b,NY.GDP.MKTP.CD,{gdp}\n"
        )
        cli.main(["rebuild", str(survey_csv), str(indicator_csv), output_dir])
        cli.main(
            [
                "sql",
                output_dir,
                "SELECT gdp FROM country_indicators JOIN poverty_surveys USING (country_code)",
            ]
        )
        assert gdp in capsys.readouterr().out
