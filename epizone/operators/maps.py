"""Parse and serialize GeoJSON zone boundaries. Geometries are passed through unchanged as JSON strings."""

import json
import uuid
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    from_json,
    inline_outer,
    length,
    lit,
    map_filter,
    map_keys,
    nullif,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    substr,
    to_json,
    when,
)

from epizone.functions import cells
from epizone.functions.numbers import finite_or_null
from epizone.functions.polygons import is_valid_area
from epizone.operators.aliases import resolve_aliases
from epizone.operators.joins import skew_aware_join
from epizone.session import get_shuffle_partitions
from epizone.sources.folders import materialise

NAME_PROPERTIES = ("zone", "zone_code", "province")
# Snapshot fields displayed on the map, and their Spark SQL types.
SCORE_PROPERTIES = {
    "warning_score": "double",
    "next7d_prob": "double",
    "on_border": "boolean",
    "new_cases_last7": "bigint",
}

_STANDARD_MEMBERS = ["type", "properties", "geometry"]
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
# Matches numbers that may not round-trip through a double.
_HIGH_PRECISION_NUMBER_PATTERN = r"[\d.]{17}|\d[eE][+-]?\d\d"


def parse_feature_collections(files: DataFrame) -> DataFrame:
    """Return one row per feature, with a 1-based ``feature_no``, typed properties and members as JSON strings.

    A file without features yields one row with a null ``feature_no``, and with ``problem`` set unless its feature
    list is simply empty. A truncated file yields no features.
    """
    # The parser stops after the first JSON value. To detect trailing content, wrap the text in an object and require
    # its only other member to be a random sentinel key that no file can predict.
    sentinel = uuid.uuid4().hex
    wrapped_json = concat(
        lit('{"whole":{"collection":'), "geojson", lit(f',"{sentinel}":null}}}}')
    )
    parsed = from_json(
        wrapped_json,
        "whole map<string,struct<features:array<string>>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )
    features = col("whole")["collection"]["features"]
    is_single_value = map_keys("whole").eqNullSafe(lit(["collection", sentinel]))
    parse_error = (
        when(col("is_null"), "no content")
        .when(col("unreadable").isNotNull() | ~is_single_value, "not valid GeoJSON")
        .when(features.isNull(), "no list of features")
    )
    properties = col("own")
    has_extra_members = (
        size(array_except(map_keys("members"), lit(_STANDARD_MEMBERS))) > 0
    )
    return (
        files.select(
            "file_name",
            col("geojson").isNull().alias("is_null"),
            inline_outer(array(parsed)),
        )
        .withColumn("problem", parse_error)
        .select(
            "file_name",
            "problem",
            posexplode_outer(when(col("problem").isNull(), features)).alias(
                "position", "feature"
            ),
        )
        .withColumn("members", _parse_json_members(col("feature")))
        .withColumn("own", _parse_json_members(col("members")["properties"]))
        .select(
            "file_name",
            "problem",
            (col("position") + 1).alias("feature_no"),
            *(properties[name].alias(name) for name in NAME_PROPERTIES),
            *(
                _cast_property(properties[name], data_type).alias(name)
                for name, data_type in SCORE_PROPERTIES.items()
            ),
            col("members")["geometry"].alias("geometry_json"),
            col("members")["properties"].alias("properties_json"),
            when(
                has_extra_members,
                _serialize_members_except(col("feature"), *_STANDARD_MEMBERS),
            ).alias("extra_members"),
        )
    )


def _parse_json_members(json_object: Column) -> Column:
    return from_json(json_object, "map<string,string>")


def _cast_property(text: Column, data_type: str) -> Column:
    return (
        finite_or_null(text.try_cast(data_type))
        if data_type == "double"
        else text.try_cast(data_type)
    )


def _strip_braces(json_object: Column) -> Column:
    """Return the text inside a JSON object's braces, or null if the object is empty."""
    return nullif(substr(json_object, lit(2), length(json_object) - 2), lit(""))


def _build_json_object(*members: Column) -> Column:
    return concat(lit("{"), concat_ws(",", *members), lit("}"))


def _serialize_members_except(json_object: Column, *excluded_keys: str) -> Column:
    members = from_json(json_object, "map<string,variant>")
    return _strip_braces(
        to_json(map_filter(members, lambda key, _: ~key.isin(*excluded_keys)))
    )


def update_feature_scores(features: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Overwrite the score properties of features whose zone is in the snapshot, and flag them as ``matched``."""
    current_scores = snapshot.select("zone", struct(*SCORE_PROPERTIES).alias("current"))
    is_matched = col("current").isNotNull()
    scores = {
        name: when(is_matched, col("current")[name]).otherwise(col(name))
        for name in SCORE_PROPERTIES
    }
    joined_df = skew_aware_join(
        features, current_scores, "zone", ["file_name", "feature_no"]
    )
    return joined_df.withColumns({"matched": is_matched, **scores}).drop("current")


def to_geojson_lines(features: DataFrame) -> DataFrame:
    """Serialize each scored feature as one line of GeoJSON, preserving its original members and properties."""
    scores_json = to_json(struct(*SCORE_PROPERTIES), {"ignoreNullFields": "false"})
    updated_json = _build_json_object(
        _serialize_members_except(col("properties_json"), *SCORE_PROPERTIES),
        _strip_braces(scores_json),
    )
    properties = when(col("matched"), updated_json).otherwise(col("properties_json"))
    feature = _build_json_object(
        lit('"type":"Feature"'),
        col("extra_members"),
        concat(lit('"properties":'), coalesce(properties, lit("null"))),
        concat(lit('"geometry":'), coalesce("geometry_json", lit("null"))),
    )
    return features.select(regexp_replace(feature, "[\r\n]", "").alias("feature"))


def _serialize_json_value(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(key)}:{_serialize_json_value(member)}"
                for key, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_serialize_json_value, value)) + "]"
    return str(value) if isinstance(value, Decimal) else json.dumps(value)


def _extract_exact_geometries(texts: pa.Array) -> pa.Array:
    feature_lists = (
        json.loads(text, parse_float=Decimal)["features"] for text in texts.to_pylist()
    )
    geometry_lists = (
        [
            feature.get("geometry") if isinstance(feature, dict) else None
            for feature in features
        ]
        for features in feature_lists
    )
    serialized = [
        [
            None if geometry is None else _serialize_json_value(geometry)
            for geometry in geometries
        ]
        for geometries in geometry_lists
    ]
    return pa.array(serialized, pa.list_(pa.string()))


def restore_geometry_precision(features: DataFrame, files: DataFrame) -> DataFrame:
    """Restore precision lost when Spark parses numbers as doubles. Only files with very long numbers are reparsed."""
    affected_files = files.filter(
        col("geojson").rlike(_HIGH_PRECISION_NUMBER_PATTERN)
    ).join(features, "file_name", "left_semi")
    geometries = arrow_udf(_extract_exact_geometries, "array<string>")("geojson")
    exact_df = materialise(affected_files).select(
        "file_name", posexplode_outer(geometries).alias("feature_no", "exact")
    )
    joined_df = features.join(
        exact_df.withColumn("feature_no", col("feature_no") + 1),
        ["file_name", "feature_no"],
        "left",
    )
    return joined_df.withColumn(
        "geometry_json", coalesce("exact", "geometry_json")
    ).drop("exact")


def classify_boundaries(features: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve zone aliases and add a ``status`` to each feature, marking each zone's first valid boundary as kept."""
    feature_key = ["file_name", "feature_no"]
    repartitioned_df = features.repartition(
        get_shuffle_partitions(features.sparkSession), *feature_key
    )
    validated_df = repartitioned_df.select(
        *feature_key,
        cells.as_zone(col("zone")).alias("zone"),
        "zone_code",
        "province",
        "geometry_json",
        is_valid_area(col("geometry_json")).alias("is_valid"),
    )
    resolved_df = materialise(
        resolve_aliases(materialise(validated_df), "zone", aliases, feature_key)
    )
    first_valid_df = (
        resolved_df.filter("is_valid")
        .groupBy("zone")
        .agg(F.min(struct(*feature_key)).alias("first"))
    )
    status = (
        when(col("zone").isNull(), "no_zone")
        .when(col("geometry_json").isNull(), "no_geometry")
        .when(~col("is_valid"), "invalid_geometry")
        .when(struct(*feature_key) != col("first"), "repeat")
        .otherwise("kept")
    )
    classified_df = skew_aware_join(
        resolved_df, first_valid_df, "zone", feature_key
    ).withColumn("status", status)
    return classified_df.select(
        *feature_key, *NAME_PROPERTIES, "status", "geometry_json"
    )


def to_base_map_lines(boundaries: DataFrame) -> DataFrame:
    """Serialize each boundary as one line of GeoJSON with only the name properties."""
    properties_json = to_json(struct(*NAME_PROPERTIES), {"ignoreNullFields": "false"})
    feature = format_string(
        '{"type":"Feature","properties":%s,"geometry":%s}',
        properties_json,
        "geometry_json",
    )
    return boundaries.select(regexp_replace(feature, "[\r\n]", "").alias("feature"))
