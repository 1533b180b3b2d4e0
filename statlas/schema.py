"""Table names, keys and column lists shared across pipeline stages."""

PANEL_TABLE = "country_indicators"
SURVEY_TABLE = "poverty_surveys"

DECILES = tuple(f"decile{number}" for number in range(1, 11))
GEOGRAPHY_COLUMNS = ("country_name", "region_code", "region_name")

PANEL_KEY = ("year", "country_code")
SERIES_KEY = ("country_code", "indicator_code")
OBSERVATION_KEY = (*SERIES_KEY, "year")
SURVEY_KEY = (
    "country_code",
    "survey_year",
    "survey_acronym",
    "survey_coverage",
    "reporting_level",
)
ESTIMATE_KEY = (*SURVEY_KEY, "welfare_type", "poverty_line")

# The string columns that precede the year columns in the indicator extract.
SERIES_LABELS = ("country_name", "country_code", "indicator_name", "indicator_code")

# Survey extract schema: columns in file order, with their Spark types.
SURVEY_FIELDS = {
    "region_name": "string",
    "region_code": "string",
    "country_name": "string",
    "country_code": "string",
    "reporting_year": "int",
    "reporting_level": "string",
    "survey_acronym": "string",
    "survey_coverage": "string",
    "survey_year": "double",
    "welfare_type": "string",
    "survey_comparability": "int",
    "comparable_spell": "string",
    "poverty_line": "double",
    "headcount": "double",
    "poverty_gap": "double",
    "poverty_severity": "double",
    "watts": "double",
    "mld": "double",
    "gini": "double",
    "polarization": "double",
    **dict.fromkeys(DECILES, "double"),
    "cpi": "double",
    "ppp": "double",
    "reporting_pop": "double",
    "reporting_gdp": "double",
    "reporting_pce": "double",
    "is_interpolated": "boolean",
    "distribution_type": "string",
    "estimation_type": "string",
    "spl": "double",
    "spr": "double",
    "pg": "double",
    "estimate_type": "string",
}
