"""Parse and classify response indicators: categorical and free-text data on each location's outbreak response."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from epizone.functions import cells
from epizone.functions.file_names import stem
from epizone.operators.aliases import resolve_aliases
from epizone.operators.reports import with_zone_and_date
from epizone.sources.folders import materialise

TRANSLATION_SUFFIX = "_en"


def parse_responses(lines: DataFrame) -> DataFrame:
    """Add ``zone``, ``date``, the file stem as ``metric`` and the trimmed text as ``value``."""
    return with_zone_and_date(lines).withColumns(
        {
            "metric": stem(col("file_name")),
            "value": cells.trim_to_null(col("value_text")),
        }
    )


def classify_places(
    parsed_df: DataFrame, aliases: DataFrame, provinces: DataFrame, country: str
) -> DataFrame:
    """Deduplicate to one value per place, date and indicator, and label each place as zone, province or national.

    Translated copies of indicators are dropped, and a null place defaults to ``country``.
    """
    key_columns = ("place", "date", "indicator")
    max_value = F.max("value").alias("value")
    # Aggregate before resolving aliases, so the join sees each spelling only once per date and indicator.
    preaggregated_df = materialise(
        parsed_df.dropna(subset=["date", "value"])
        .filter(~col("metric").endswith(TRANSLATION_SUFFIX))
        .withColumnsRenamed({"zone": "place", "metric": "indicator"})
        .groupBy(*key_columns)
        .agg(max_value)
    )
    resolved_df = resolve_aliases(
        preaggregated_df, "place", aliases, ["date", "indicator"]
    ).fillna({"place": country})
    province_lookup = provinces.select(
        col("province").alias("place"), lit(True).alias("is_province")
    ).distinct()
    place_level = (
        when(col("place") == country, "national")
        .when(col("is_province"), "province")
        .otherwise("zone")
    )
    return (
        resolved_df.groupBy(*key_columns)
        .agg(max_value)
        .join(province_lookup, "place", "left")
        .select(*key_columns, "value", place_level.alias("place_level"))
    )
