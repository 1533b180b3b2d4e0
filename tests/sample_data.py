"""Small input tables for tests. All names, figures and deliberately malformed CSV lines are synthetic."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from statlas.catalog import STANDARD_CATALOG
from statlas.schema import DECILES, SERIES_LABELS, SURVEY_FIELDS

NAN = float("nan")
YEARS = (2003, *range(2007, 2020))
CODES = {indicator.measure: indicator.code for indicator in STANDARD_CATALOG}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_LINE_SCHEMA = {
    "line_id": pa.int64(),
    "file_name": pa.string(),
    "line_no": pa.int32(),
    "line_text": pa.string(),
}
_SCHEMAS = {
    "raw_indicators": {
        **dict.fromkeys(SERIES_LABELS, pa.string()),
        **{f"y{year}": pa.float64() for year in YEARS},
    },
    "raw_surveys": {
        "row_id": pa.int64(),
        **{name: _ARROW_TYPES[dtype] for name, dtype in SURVEY_FIELDS.items()},
    },
    "indicator_catalog": dict.fromkeys(
        ["indicator_code", "topic", "panel_column"], pa.string()
    ),
    "indicator_revisions": {
        "revision_id": pa.int64(),
        "country_code": pa.string(),
        "indicator_code": pa.string(),
        "obs_year": pa.int32(),
        "obs_value": pa.float64(),
        "withdrawn": pa.bool_(),
        "published_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
    },
    "indicator_csv_lines": _LINE_SCHEMA,
    "survey_csv_lines": _LINE_SCHEMA,
}

_NAMES = (
    "Alpha",
    "Alpha",
    None,
    "",
    " edge ",
    'Say "hi", twice',
    "back\\slash\\",
    "NA",
    "Ünï😀",
    "￮",
    "#1",
    "null",
)
_REGIONS = (
    ("L", "Latin America & Caribbean"),
    ("M", "Latin America & Caribbean"),
    ("N", "North"),
    ("U", None),
    ("", "Nowhere"),
)
_SURVEY_YEARS = (1994, 1996, 2004, 2010, 2011, 2015, 2016, 2023, 2025)
_COUNTRIES = (*(f"C{number:02d}" for number in range(20)), "c01", " C01", "NA")


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except the catalog, which defaults to standard."""
    catalog = [
        dict(zip(_SCHEMAS["indicator_catalog"], indicator))
        for indicator in STANDARD_CATALOG
    ]
    data_dir.mkdir(exist_ok=True)
    for name, columns in _SCHEMAS.items():
        rows = {"indicator_catalog": catalog, **tables}.get(name, [])
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            data_dir / f"{name}.parquet",
            write_statistics=False,
        )
    return str(data_dir)


def series(country: str | None, measure: str, **year_values: float | None) -> dict:
    return {
        "country_code": country,
        "indicator_code": CODES.get(measure, measure),
        **year_values,
    }


def make_surveys(*surveys: dict) -> list[dict]:
    """Build survey rows with default key and region columns, assigning row IDs in argument order."""
    defaults = {
        "region_code": "L",
        "region_name": "Latin America & Caribbean",
        "survey_year": 2011.0,
        "survey_acronym": "HS",
        "survey_coverage": "national",
        "reporting_level": "national",
    }
    return [
        {**defaults, "row_id": row_id, **survey}
        for row_id, survey in enumerate(surveys)
    ]


def make_revision(
    revision_id: int,
    country: str | None,
    measure: str | None,
    year: int | None,
    value: float | None,
    *,
    day: float = 0,
    withdrawn: bool = False,
    delay: timedelta = timedelta(),
) -> dict:
    """Build a revision published `day` days into 2025 and received after `delay`."""
    published_at = datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=day)
    return {
        **series(country, measure),
        "revision_id": revision_id,
        "obs_year": year,
        "obs_value": value,
        "withdrawn": withdrawn,
        "published_at": published_at,
        "received_at": published_at + delay,
    }


def csv_line(fields, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        "NaN" if field != field else "" if field is None else field for field in fields
    )
    return buffer.getvalue()


def make_line_rows(files: dict[str, list[str | None]]) -> list[dict]:
    """Build one row per file line. A None entry marks a missing line and leaves a gap in the line numbers."""
    lines = [
        (file_name, line_no, text)
        for file_name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
        if text is not None
    ]
    return [
        dict(zip(_LINE_SCHEMA, (line_id, *line)))
        for line_id, line in enumerate(reversed(lines))
    ]


def _inject_missing_values(row: dict, rng: random.Random, missing_rate: float) -> dict:
    missing_by_type = {str: ("", None), float: (NAN, None)}
    return {
        name: (
            rng.choice(missing_by_type.get(type(value), (None,)))
            if rng.random() < missing_rate
            else value
        )
        for name, value in row.items()
    }


def _make_dirty_surveys(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(260):
        country_index = rng.choice(
            [0, rng.randrange(len(_COUNTRIES)), rng.randrange(len(_COUNTRIES))]
        )
        region_code, region_name = _REGIONS[
            (country_index + (rng.random() < 0.05)) % len(_REGIONS)
        ]
        shares = sorted(rng.uniform(1, 9) for _ in DECILES)
        row = {
            **{
                name: rng.random()
                for name, dtype in SURVEY_FIELDS.items()
                if dtype == "double"
            },
            **{name: share / sum(shares) for name, share in zip(DECILES, shares)},
            "region_code": region_code,
            "region_name": region_name,
            "country_code": _COUNTRIES[country_index],
            "country_name": _NAMES[
                (country_index + (rng.random() < 0.1)) % len(_NAMES)
            ],
            "survey_year": rng.choice(_SURVEY_YEARS) + rng.choice([0, 0.75]),
            "survey_acronym": "HS",
            "survey_coverage": "national",
            "reporting_level": rng.choice(
                ["national", "national", "national", "urban", "National"]
            ),
            "welfare_type": rng.choice(["income", "consumption"]),
            "survey_comparability": rng.randrange(2),
            "poverty_line": rng.choice([2.25, 2.25, 7.0]),
            "reporting_pop": rng.choice(
                [1000.5, 1000.5, 3000000000.9, 250.0, 0.4, -7.9]
            ),
            "is_interpolated": rng.random() < 0.5,
        }
        if rng.random() < 0.2:
            row[rng.choice(["gini", "poverty_gap", "decile1", "decile5"])] = rng.choice(
                [0.0, -0.0, -0.5, 42.0]
            )
        rows.append(_inject_missing_values(row, rng, 0.03))
    edge_cases = [
        {"survey_year": 3e9},
        {"survey_year": -0.5},
        {"reporting_pop": 2.0**63},
        dict.fromkeys(DECILES),
    ]
    rows += [{**row, **edge_case} for row, edge_case in zip(rows, edge_cases)] + rows[
        10:20
    ]
    rows = [{**row, "row_id": 3 * index - 5} for index, row in enumerate(rows)]
    return rng.sample(rows, len(rows))


def _make_dirty_indicators(rng: random.Random) -> list[dict]:
    rows = []
    codes = [code for measure, code in CODES.items() if measure != "child_emp"]
    for country in (
        *_COUNTRIES[:18],
        "C00",
        "C00",
        "C00",
        "c01",
        "NA",
        "WORLD",
        "",
        None,
    ):
        for code in (
            *codes,
            "ny.gdp.mktp.cd",
            "NY.GDP.MKTP.CD ",
            "it's `odd`\\",
            "year",
        ):
            scale = 3e5 if code == CODES["gdp"] else 4
            # Binary fractions sum exactly in any order, so ties resolve the same way in every engine.
            values = {
                f"y{year}": rng.randint(-64, 4096) / 1024 * scale for year in YEARS[:-1]
            }
            if code == CODES["hospital_beds"]:
                values = dict.fromkeys(values, 2.5)
            elif rng.random() < 0.1:
                values["y2012"] *= 512
            labels = {
                "country_name": rng.choice(_NAMES),
                "indicator_name": rng.choice([*_NAMES, "x" * 3000]),
            }
            rows.append(
                _inject_missing_values({**labels, **series(country, code)}, rng, 0.02)
                | _inject_missing_values(values, rng, 0.1)
            )
    return [
        *rows,
        *rows[200:230],
        {},
        series("C18", "tax_revenue", y2015=1.0),
        series("C19", "gdp", y2015=NAN),
    ]


def _make_dirty_revisions(rng: random.Random) -> list[dict]:
    rows = [
        make_revision(
            revision_id,
            rng.choice(["C00", "C00", "C01", "C19", "c01", "WORLD", "", None]),
            rng.choice(
                ["gdp", "gdp", "pop_65_plus_male", "child_emp", "unheard of", "", None]
            ),
            rng.choice([2015, 2015, 2019, 2031, -4, None]),
            rng.choice([rng.random(), rng.random(), 0.0, NAN, None]),
            day=rng.choice([0, 0.5, 0.99, 1, 40, -21000.25]),
            withdrawn=rng.random() < 0.2,
            delay=timedelta(
                hours=rng.choice([0, 24, 900]), microseconds=rng.randrange(2)
            ),
        )
        for revision_id in range(400)
    ]
    rows += [
        *rows[:40],
        make_revision(400, "C18", "tax_revenue", 2015, 1.0, withdrawn=True),
    ]
    return rng.sample(rows, len(rows))


def _make_dirty_survey_files(surveys: list[dict]) -> dict[str, list[str | None]]:
    def format_row(row: dict, quoting: int = csv.QUOTE_MINIMAL, **overrides) -> str:
        return csv_line(
            [{**row, **overrides}.get(name) for name in SURVEY_FIELDS], quoting
        )

    doubles = [
        "12,5",
        "<0.1",
        " 1",
        "1d",
        "Infinity",
        "0x1p3",
        "nan",
        ".",
        "1e",
        "NA",
        "+.5",
        "5.",
        "-1E-3",
        "١",
    ]
    valid_line = format_row(surveys[0], region_name="North")
    return {
        "b.csv": [
            "\ufeff" + csv_line(SURVEY_FIELDS),
            *map(format_row, surveys[:90]),
            "",
        ],
        "B é+%.csv": [
            "\ufeff" + csv_line(SURVEY_FIELDS, csv.QUOTE_ALL),
            *(format_row(row, csv.QUOTE_ALL) for row in surveys[90:160]),
        ],
        "broken.csv": [
            csv_line(SURVEY_FIELDS),
            *(format_row(surveys[1], gini=text) for text in doubles),
            *(
                format_row(surveys[2], reporting_year=text)
                for text in ["2147483648", "+007", "1.0", "NaN"]
            ),
            *(
                format_row(surveys[3], is_interpolated=text)
                for text in ["tRuE", "yes", "1", "NA"]
            ),
            valid_line + ",",
            valid_line[: valid_line.rindex(",")],
            '"' + valid_line,
            'a"b""c' + valid_line,
            '"a"b' + valid_line,
            valid_line + '"x""',
            " ",
        ],
        "lost header.csv": [None, valid_line],
    }


def _make_dirty_indicator_files(indicators: list[dict]) -> dict[str, list[str | None]]:
    labels = ["Country Name", "Country Code", "Indicator Name", "Indicator Code"]

    def format_file(
        rows: list[dict], years, extra: list[str], quoting: int
    ) -> list[str]:
        columns = [*SERIES_LABELS, *extra, *(f"y{year}" for year in years)]
        records = [
            [*labels, *extra, *years],
            *(
                [row.get(name, "note" * (name in extra)) for name in columns]
                for row in rows
            ),
        ]
        return [csv_line(fields, quoting) for fields in records]

    return {
        "b.csv": format_file(indicators[::2], YEARS, [], csv.QUOTE_MINIMAL),
        "quoted.csv": format_file(
            indicators[1::3],
            (2016, 2015, 2011),
            ["", "Note 2020", "20201", " 2020"],
            csv.QUOTE_ALL,
        ),
        "broken.csv": [
            "\ufeff" + csv_line([*labels[:3], 1999, 2015, "count", "big", "flag"]),
            'a"b,C01,"x ""y"", z",NY.GDP.MKTP.CD,1e3,-9223372036854775808,9223372036854775808,TRUE',
            '"' + 'long "" ' * 4000 + '",NA,"",,NA,"+1",1,NaN',
            'a,C01,x,NY.GDP.MKTP.CD,"12,5",2,2,false',
            'a,C01,"open,NY.GDP.MKTP.CD,1,x,x,x',
            "a,C01,x,NY.GDP.MKTP.CD,1,x,x",
            "",
        ],
        "lost header.csv": [None, "a,C01,x,NY.GDP.MKTP.CD,1"],
        "only header.csv": [csv_line([*labels, 2015])],
    }


def make_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate input tables with realistic data quality issues and rows skewed toward one country."""
    rng = random.Random(seed)
    surveys = _make_dirty_surveys(rng)
    indicators = _make_dirty_indicators(rng)
    multi_line_name = "two\r\nlines\n"
    return {
        "raw_surveys": [
            *surveys,
            {
                **surveys[0],
                "row_id": -100,
                "country_code": "C02",
                "country_name": multi_line_name,
            },
        ],
        "raw_indicators": [
            *indicators,
            {**indicators[0], "country_name": multi_line_name},
        ],
        "indicator_revisions": _make_dirty_revisions(rng),
        "survey_csv_lines": make_line_rows(_make_dirty_survey_files(surveys)),
        "indicator_csv_lines": make_line_rows(_make_dirty_indicator_files(indicators)),
    }
