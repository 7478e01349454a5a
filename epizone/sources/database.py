"""Full refresh of tables in a JDBC database or the Spark catalog."""

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from epizone.errors import DataQualityError

MAX_CONNECTIONS = 16
ROWS_PER_INSERT = 10_000


def _get_existing_columns(
    spark: SparkSession, jdbc_url: str, table_name: str
) -> set[str] | None:
    """Return the lowercased column names, or None on any read error, since missing-table errors vary by database."""
    try:
        return {
            column.lower() for column in spark.read.jdbc(jdbc_url, table_name).columns
        }
    except (Py4JJavaError, PySparkException):
        return None


def refresh_jdbc_tables(
    tables: Mapping[str, DataFrame], jdbc_url: str, connections: int = MAX_CONNECTIONS
) -> None:
    """Create each table if it does not exist; otherwise truncate and reload it, preserving indexes and grants.

    If a target table is missing a column, raises ``DataQualityError`` before truncating any table. Each connection
    commits independently, so readers may see a partially loaded table. Rerunning repairs a partial load.
    """
    for table_name, df in tables.items():
        existing_columns = _get_existing_columns(df.sparkSession, jdbc_url, table_name)
        if existing_columns is not None and (
            missing_columns := [
                column
                for column in df.columns
                if column.lower() not in existing_columns
            ]
        ):
            raise DataQualityError(
                f"Add the columns {', '.join(missing_columns)} to the table {table_name}; nothing was loaded"
            )
    options = {
        "truncate": "true",
        "numPartitions": str(connections),
        "batchsize": str(ROWS_PER_INSERT),
    }
    for table_name, df in tables.items():
        df.write.jdbc(jdbc_url, table_name, mode="overwrite", properties=options)


def refresh_catalog_table(df: DataFrame, schema: str, table_name: str) -> None:
    """Create or replace a table in an existing catalog schema. Its columns may change between runs."""
    df.write.saveAsTable(f"{schema}.{table_name}", mode="overwrite")
