"""Run user-supplied SQL with read-only access to a single table."""

import json
import re
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame

from epizone.errors import UnsafeQueryError

# Leaf nodes that do not read a table: the query's own CTEs, literal rows and ranges.
ALLOWED_LEAF_NODES = {
    "CTERelationRef",
    "UnionLoopRef",
    "LocalRelation",
    "ResolvedInlineTable",
    "OneRowRelation",
    "Range",
}
# Plan nodes that expose a stored view or execute arbitrary code.
_FORBIDDEN_NODE_PATTERN = re.compile(
    r"View|Reflect|ScriptTransformation|UD[AT]?F|ScalaAggregator|Command|SQL\w*Function"
)
_QUALIFIED_TABLE_PATTERN = re.compile(r"UnresolvedRelation \[[^\]]*,")


def _iter_plan_nodes(plan: Any) -> Iterator[dict]:
    """Yield every operator and expression in a JSON query plan, including those in subqueries."""
    if isinstance(plan, dict):
        if "class" in plan:
            yield plan
        plan = list(plan.values())
    if isinstance(plan, list):
        for child in plan:
            yield from _iter_plan_nodes(child)


def run_restricted_query(
    df: DataFrame, table_name: str, sql: str, parameters: Mapping[str, Any]
) -> DataFrame:
    """Run a single query against ``df``, exposed as ``table_name``, binding ``:name`` markers to ``parameters``.

    The query is first analyzed against an empty placeholder table. It is rejected if the analyzed plan reads any table
    or path, or calls Java methods, scripts or UDFs.
    """
    spark = df.sparkSession
    sql = sql.strip().removesuffix(";")
    # Reject qualified names before analysis, because resolving a path already opens it.
    if _QUALIFIED_TABLE_PATTERN.search(
        spark._jsparkSession.sessionState().sqlParser().parseQuery(sql).toString()
    ):
        raise UnsafeQueryError(f"A query may read only {table_name}")
    query = f"SELECT * FROM (\n{sql}\n)"
    placeholder_sql = f"SELECT inline(CAST(NULL AS array<{df.schema.simpleString()}>))"
    dry_run_df = spark.sql(
        f"WITH {table_name} AS ({placeholder_sql}) {query}", args=dict(parameters)
    )
    for node in _iter_plan_nodes(
        json.loads(dry_run_df._jdf.queryExecution().analyzed().toJSON())
    ):
        package, _, node_type = node["class"].rpartition(".")
        is_leaf_operator = node["num-children"] == 0 and not package.startswith(
            "org.apache.spark.sql.catalyst.expressions"
        )
        if (
            _FORBIDDEN_NODE_PATTERN.search(node_type)
            or is_leaf_operator
            and node_type not in ALLOWED_LEAF_NODES
        ):
            raise UnsafeQueryError(
                f"A query may read only {table_name} and use only built-in functions, but has a {node_type}"
            )
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {table_name} AS (SELECT * FROM {{table}}) {escaped_query}",
        args=dict(parameters),
        table=df,
    )
