"""Extract structured briefings from free-text bulletins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_number,
    format_string,
    left,
    length,
    lit,
    lower,
    size,
    when,
)

from epizone.functions import prose
from epizone.operators.gazetteer import Gazetteer
from epizone.sources.tables import create_small_table

BULLETIN_SUFFIX = ".txt"
MAX_SUMMARY_ZONES = 8
BRIEFING_SCHEMA = (
    "source string, summary string, total_cases bigint, total_deaths bigint, case_fatality_ratio double, "
    "affected_zones array<string>, severity_flags array<string>, cross_border_mentions array<string>"
)


def select_bulletins(files_df: DataFrame) -> DataFrame:
    """Filter to text files and add ``source``, the file name without its extension. Null bodies become empty."""
    file_name = col("file_name")
    return files_df.filter(file_name.endswith(BULLETIN_SUFFIX)).select(
        file_name,
        left(file_name, length(file_name) - len(BULLETIN_SUFFIX)).alias("source"),
        coalesce("body", lit("")).alias("body"),
    )


def _case_fatality_ratio() -> Column:
    return prose.fatality_ratio(col("total_deaths"), col("total_cases"))


def with_counts(bulletins_df: DataFrame) -> DataFrame:
    """Add the first case and death totals found in the text, and the case fatality ratio."""
    totals = {
        "total_cases": prose.extract_count_before(col("body"), "confirmed cases"),
        "total_deaths": prose.extract_count_before(col("body"), "deaths"),
    }
    return bulletins_df.withColumns(totals).withColumn(
        "case_fatality_ratio", _case_fatality_ratio().cast("double")
    )


def with_flags(bulletins_df: DataFrame) -> DataFrame:
    """Add arrays of the severity and border terms found in the text."""
    flags = {
        "severity_flags": prose.find_terms(col("_lowered"), prose.SEVERITY_TERMS),
        "cross_border_mentions": prose.find_terms(col("_lowered"), prose.BORDER_TERMS),
    }
    # Use a temporary column so that the text is lowercased once rather than once per term.
    return (
        bulletins_df.withColumn("_lowered", lower("body"))
        .withColumns(flags)
        .drop("_lowered")
    )


def _format_summary() -> Column:
    # concat returns null if any input is null and concat_ws skips nulls, so clauses with missing values are omitted.
    counts_text = concat_ws(
        "; ",
        concat(format_number("total_cases", 0), lit(" confirmed cases")),
        concat(format_number("total_deaths", 0), lit(" deaths")),
        concat(
            lit("case-fatality ratio "), _case_fatality_ratio().cast("string"), lit("%")
        ),
    )
    headline = when(counts_text == "", "counts not detected in text").otherwise(
        counts_text
    )
    zones = array_join(F.slice("affected_zones", 1, MAX_SUMMARY_ZONES), ", ")
    return concat_ws(
        " ",
        format_string("Latest bulletin (%s) reports %s.", "source", headline),
        when(size("affected_zones") > 0, format_string("Zones named: %s.", zones)),
        when(size("cross_border_mentions") > 0, "Cross-border risk flagged."),
    )


def build_briefings(bulletins_df: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Build one briefing per bulletin, with its counts, zones, flags and a text summary."""
    return with_flags(with_counts(gazetteer.tag(bulletins_df))).select(
        "source",
        _format_summary().alias("summary"),
        "total_cases",
        "total_deaths",
        "case_fatality_ratio",
        "affected_zones",
        "severity_flags",
        "cross_border_mentions",
    )


def empty_briefing(spark: SparkSession) -> DataFrame:
    """Return the placeholder briefing used when there are no bulletins."""
    return create_small_table(
        spark,
        [("none", "No bulletin was found.", None, None, None, [], [], [])],
        BRIEFING_SCHEMA,
    )
