"""Resolve former and variant place names to their canonical names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by

from epizone.functions import cells
from epizone.functions.names import clean_zone_name
from epizone.operators.joins import skew_aware_join
from epizone.sources.folders import materialise


def _drop_incomplete_aliases(aliases_df: DataFrame) -> DataFrame:
    return aliases_df.dropna(subset=["observed_name", "canonical_nom"])


def resolve_aliases(
    df: DataFrame,
    name_col: str,
    aliases_df: DataFrame,
    salt_cols: Sequence[str],
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Replace each value of ``name_col`` with the canonical name from its latest alias entry, if there is one.

    Aliases are not resolved transitively. ``salt_cols`` are columns that vary among rows with the same name.
    For ``count_in``, see ``skew_aware_join``.
    """
    latest_aliases_df = (
        _drop_incomplete_aliases(aliases_df)
        .groupBy(col("observed_name").alias(name_col))
        .agg(max_by("canonical_nom", "alias_id").alias("_canonical"))
    )
    resolved_df = skew_aware_join(
        df, latest_aliases_df, name_col, salt_cols, count_in=count_in
    )
    return resolved_df.withColumn(name_col, coalesce("_canonical", name_col)).select(
        *df.columns
    )


def find_conflicting_aliases(aliases_df: DataFrame) -> DataFrame:
    """Return names that map to multiple canonical names, with the number of mappings and the latest one."""
    mappings_df = (
        _drop_incomplete_aliases(aliases_df)
        .groupBy("observed_name", "canonical_nom")
        .agg(F.max("alias_id").alias("alias_id"))
    )
    return (
        mappings_df.groupBy("observed_name")
        .agg(
            count("*").alias("n_meanings"),
            max_by("canonical_nom", "alias_id").alias("canonical_nom"),
        )
        .filter(col("n_meanings") > 1)
    )


def audit_zone_spellings(
    lines_df: DataFrame, aliases_df: DataFrame, known_zones_df: DataFrame
) -> DataFrame:
    """Report each spelling's canonical zone, whether that zone is known, and how many spellings share its cleaned name."""
    spellings_df = materialise(
        lines_df.groupBy(cells.as_zone(col("nom")).alias("zone"))
        .agg(count("*").alias("n_lines"))
        .filter(col("zone").isNotNull() & ~cells.is_header(col("zone")))
        .withColumn("canonical_zone", col("zone"))
    )
    resolved_df = resolve_aliases(spellings_df, "canonical_zone", aliases_df, ["zone"])
    zone_lookup_df = known_zones_df.select(
        col("zone").alias("canonical_zone"), lit(True).alias("is_known")
    )
    cleaned_df = materialise(
        skew_aware_join(resolved_df, zone_lookup_df, "canonical_zone", ["zone"])
        .fillna({"is_known": False})
        .withColumn("clean_zone", clean_zone_name(col("canonical_zone")))
    )
    spelling_counts_df = cleaned_df.groupBy("clean_zone").agg(
        count("*").alias("n_spellings")
    )
    return skew_aware_join(
        cleaned_df, spelling_counts_df, "clean_zone", ["zone"]
    ).select(
        "zone", "n_lines", "canonical_zone", "clean_zone", "is_known", "n_spellings"
    )
