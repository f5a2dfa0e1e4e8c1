"""Schema inference and flattening for JSON lines, preserving every field with its inferred type.

Spark's built-in inference accepts invalid JSON and fails on keys that differ only in case. This module parses
strictly and maps such keys to separate columns. Each column's metadata holds its ``field`` and ``stored_type``.
"""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    create_map,
    every,
    explode,
    from_json,
    inline,
    length,
    lit,
    struct,
    when,
)

from tickloom.functions.json_tokens import (
    parse_json_members,
    normalise_json_shape,
    encode_string_token,
    token_kind,
    decode_string_token,
)
from tickloom.plans.barrier import with_columns_barrier
from tickloom.plans.workspace import materialize

CORRUPT_RECORD = "_corrupt_record"


class Field(NamedTuple):
    """An inferred field: its key path, the common type of its values, and the corresponding Spark type."""

    path: tuple[str, ...]
    stored_type: str
    spark_type: str


def infer_fields(lines: DataFrame) -> list[Field]:
    """Infer the fields across every ``line``. A field whose values are all objects is replaced by its nested fields.

    Lines are first deduplicated by JSON shape, then each nesting level takes one pass over the distinct shapes.
    """
    line, token = col("line"), col("token")
    # Normalising discards a number's magnitude, so skip it for lines where a number may exceed 64 bits.
    shapes = lines.select(
        when(line.rlike(r"\d{19}"), line)
        .otherwise(normalise_json_shape(line))
        .alias("line")
    ).distinct()
    objects = shapes.select(
        array().cast("array<string>").alias("path"),
        _parse_members(line).alias("members"),
    )
    fields = {(CORRUPT_RECORD,): Field((CORRUPT_RECORD,), "text", "string")}
    while True:
        values = objects.select("path", explode("members").alias("key", "token"))
        values = materialize(
            values.select(array_append("path", col("key")).alias("path"), token)
        )
        profile = values.groupBy("path").agg(
            collect_set(token_kind(token)).alias("kinds"),
            every(token.try_cast("bigint").isNotNull() | (token == "null")).alias(
                "fits_64_bits"
            ),
            F.max(length(token)).alias("longest"),
        )
        is_nested = col("kinds") == array(lit("object"))
        profile_rows = profile.withColumn("is_nested", is_nested).collect()
        fields |= {
            tuple(row.path): _infer_field_type(*row[:-1])
            for row in profile_rows
            if not row.is_nested
        }
        if not any(row.is_nested for row in profile_rows):
            return sorted(fields.values())
        nested_values = values.join(profile.filter(is_nested), "path", "left_semi")
        objects = nested_values.select(
            "path", parse_json_members(token).alias("members")
        )


def flatten_json_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Flatten each ``line`` into a row with one column per field, named ``parent.child``.

    Mixed-type fields are kept as text. A line that is not a JSON object is stored verbatim in ``_corrupt_record``.
    """
    map_columns = {(): "members_0"}
    parsed = with_columns_barrier(
        lines.select("line"), members_0=_parse_members(col("line"))
    )

    def get_token(path: tuple[str, ...]) -> Column:
        return col(map_columns[path[:-1]])[path[-1]]

    for parent in sorted(
        {field.path[:depth] for field in fields for depth in range(1, len(field.path))}
    ):
        map_columns[parent] = f"members_{len(map_columns)}"
        parsed = with_columns_barrier(
            parsed, **{map_columns[parent]: parse_json_members(get_token(parent))}
        )

    columns: dict[str, Column] = {}
    for field in fields:
        dotted_path = ".".join(field.path)
        candidate_names = (
            dotted_path if suffix == 1 else f"{dotted_path}#{suffix}"
            for suffix in count(1)
        )
        name = next(
            name for name in candidate_names if name and name.lower() not in columns
        )
        metadata = {"field": dotted_path, "stored_type": field.stored_type}
        columns[name.lower()] = _cast_token(get_token(field.path), field).alias(
            name, metadata=metadata
        )
    return parsed.select(*columns.values())


def summarise_fields(df: DataFrame) -> DataFrame:
    """Return the non-null count and numeric mean per symbol and field for :func:`flatten_json_lines` output."""
    df, column_metadata = df.toDF(*map(str, range(len(df.columns)))), [
        field.metadata for field in df.schema
    ]
    symbol = lit(None)
    summaries = []
    for name, metadata in zip(df.columns, column_metadata):
        symbol = col(name) if metadata["field"] == "symbol" else symbol
        number = (
            col(name) if metadata["stored_type"] in ("integer", "number") else lit(None)
        )
        labels = (lit(metadata[key]).alias(key) for key in ("field", "stored_type"))
        summaries.append(
            struct(
                *labels,
                F.count(name).alias("values"),
                F.sum(number.cast("double")).alias("total"),
            )
        )
    return (
        df.groupBy(symbol.cast("string").alias("symbol"))
        .agg(array(*summaries).alias("summaries"))
        .select("symbol", inline("summaries"))
        .filter(col("values") > 0)
        # Re-aggregate because a key containing a dot can collide with a nested field's name.
        .groupBy("symbol", "field")
        .agg(
            F.max("stored_type").alias("stored_type"),
            F.sum("values").alias("value_count"),
            (F.sum("total") / F.sum("values")).alias("mean_value"),
        )
    )


def _parse_members(line: Column) -> Column:
    return coalesce(
        parse_json_members(line),
        create_map(lit(CORRUPT_RECORD), encode_string_token(line)),
    )


def _infer_field_type(
    path: list[str], token_kinds: list[str], fits_64_bits: bool, max_length: int
) -> Field:
    integer_type = (
        "bigint" if fits_64_bits else "decimal(38,0)" if max_length <= 38 else "double"
    )
    type_mapping = {
        ("integer",): ("integer", integer_type),
        ("number",): ("number", "double"),
        ("integer", "number"): ("number", "double"),
        ("boolean",): ("boolean", "boolean"),
        ("array",): ("array", "array<string>"),
    }
    return Field(
        tuple(path), *type_mapping.get(tuple(sorted(token_kinds)), ("text", "string"))
    )


def _cast_token(token: Column, field: Field) -> Column:
    value = when(token != "null", token)
    if field.stored_type == "text":
        return coalesce(decode_string_token(value), value)
    return (
        from_json(value, field.spark_type)
        if field.stored_type == "array"
        else value.cast(field.spark_type)
    )
