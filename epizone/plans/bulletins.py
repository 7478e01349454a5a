"""Jobs that parse the free-text bulletins. Array columns are returned as ``|``-delimited strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer

from epizone.operators import briefings
from epizone.operators.gazetteer import Gazetteer
from epizone.operators.shaping import join_array_columns
from epizone.plans.inputs import read_known_zones
from epizone.sources.outputs import OutputWriter
from epizone.sources.tables import read_table


def _read_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    return briefings.select_bulletins(read_table(spark, data_dir, "bulletins"))


def bulletin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the case and death totals and the fatality ratio from every bulletin."""
    return briefings.with_counts(_read_bulletins(spark, data_dir)).drop(
        "file_name", "body"
    )


def bulletin_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the severity and cross-border terms in every bulletin."""
    return join_array_columns(
        briefings.with_flags(_read_bulletins(spark, data_dir)).drop("file_name", "body")
    )


def bulletin_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the known zones mentioned in each bulletin."""
    tagged_df = Gazetteer(read_known_zones(spark, data_dir)).tag(
        _read_bulletins(spark, data_dir)
    )
    # A plain explode would make Spark search each text twice, once to filter out the empty arrays.
    return tagged_df.select(
        "source", explode_outer("affected_zones").alias("zone")
    ).dropna()


def bulletin_briefings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Turn every bulletin into a structured briefing with a summary. The written table keeps its array columns."""
    briefings_df = briefings.build_briefings(
        _read_bulletins(spark, data_dir), Gazetteer(read_known_zones(spark, data_dir))
    )
    return join_array_columns(
        OutputWriter(spark, out_dir).table("briefings", briefings_df)
    )


def latest_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the briefing for the bulletin whose file name sorts last, or a placeholder if there are no bulletins."""
    bulletins = _read_bulletins(spark, data_dir)
    latest_file_name = bulletins.agg(F.max("file_name")).first()[0]
    if latest_file_name is None:
        return join_array_columns(briefings.empty_briefing(spark))
    latest_df = bulletins.filter(col("file_name") == latest_file_name)
    return join_array_columns(
        briefings.build_briefings(
            latest_df, Gazetteer(read_known_zones(spark, data_dir))
        )
    )
