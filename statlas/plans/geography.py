"""The region and country dimensions.

The survey extract repeats its geography on every row, and the values can conflict. Deduplication keeps the
first row in file order, as defined by the `order` columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlas.operators.columns import blank_to_null, require_columns
from statlas.operators.joins import join_dimension
from statlas.operators.selection import first_per_key
from statlas.operators.small_tables import broadcast_if_small
from statlas.schema import GEOGRAPHY_COLUMNS
from statlas.sources.workspace import materialize

FILE_ORDER = ("row_id",)


def places(raw_surveys: DataFrame) -> DataFrame:
    """Select `row_id` and the geography columns from the raw extract, converting blanks to null."""
    columns = (*FILE_ORDER, "country_code", *GEOGRAPHY_COLUMNS)
    return blank_to_null(
        require_columns(raw_surveys, columns, "raw_surveys").select(*columns)
    )


def _distinct_variants(
    surveys: DataFrame, columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on `columns`, keeping the minimum `order` value. With multiple `order` columns, only project.

    Unlike selecting the entire first row, this uses a hash aggregate and avoids sorting the survey rows.
    """
    if len(order) > 1:
        return surveys.select(*columns, *order)
    return surveys.groupBy(*columns).agg(F.min(*order).alias(*order))


def regions(surveys: DataFrame, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Return one name per region code, treating null codes as a single region."""
    variants = _distinct_variants(surveys, ["region_code", "region_name"], order)
    return first_per_key(variants, ["region_code"], order).drop(*order)


def countries(surveys: DataFrame, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Return one region and name per country code, treating null codes as a single country."""
    variants = _distinct_variants(
        surveys, ["region_code", "country_name", "country_code"], order
    )
    return first_per_key(variants, ["country_code"], order).drop(*order)


def combine(country_dim: DataFrame, region_dim: DataFrame) -> DataFrame:
    """Denormalize both dimensions into a lookup table of surveyed countries, so fact tables need only one join."""
    valid_countries = country_dim.filter("country_code IS NOT NULL")
    return join_dimension(valid_countries, region_dim, ["region_code"]).select(
        "country_code", *GEOGRAPHY_COLUMNS
    )


def from_surveys(surveys: DataFrame) -> DataFrame:
    """Build the `combine` lookup table in a single scan of the cleaned surveys or the output of `places`."""
    variants = materialize(
        _distinct_variants(surveys, ["country_code", *GEOGRAPHY_COLUMNS], FILE_ORDER)
    )
    country_dim = first_per_key(
        variants.drop("region_name"), ["country_code"], FILE_ORDER
    )
    region_dim = first_per_key(
        variants.drop("country_code", "country_name"), ["region_code"], FILE_ORDER
    )
    return combine(country_dim, broadcast_if_small(region_dim.drop(*FILE_ORDER)))


def join_geography(facts: DataFrame, geography: DataFrame) -> DataFrame:
    """Left join country name, region code and region name onto `facts`; unmatched countries get nulls."""
    return join_dimension(facts, geography, ["country_code"])
