"""JSON parsing and validation against a flat Avro record schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    is_variant_null,
    lit,
    struct,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)

from gaugeworks.functions.avro_schema import (
    Field,
    SchemaError,
    default_value,
    parse_schema,
)
from gaugeworks.functions.json_values import (
    prevent_recomputation,
    member_count,
    members,
    strict_cast,
)

NOT_OBJECT = "not_object"


def with_parsed_json(df: DataFrame, json_col: str) -> DataFrame:
    """Parse the string or binary column ``json_col`` into a VARIANT column named ``document``.

    The result is null unless the input is exactly one well-formed UTF-8 JSON value. Spark stops
    parsing after the first value. To detect trailing content, the text is parsed as the first
    element of an array whose second element must be the text's checksum.

    Objects with duplicate keys require ``session.allow_duplicate_json_keys``.
    """
    text = try_validate_utf8(col(json_col).cast("string"))
    checksum = xxhash64(json_col)
    wrapped_json = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    is_fully_parsed = try_variant_get("_pair", "$[1]", "long") == checksum
    document = when(is_fully_parsed, try_variant_get("_pair", "$[0]", "variant"))
    parsed_df = df.withColumn(
        "_pair", prevent_recomputation(try_parse_json(wrapped_json))
    )
    return parsed_df.withColumn("document", prevent_recomputation(document)).drop(
        "_pair"
    )


def check_records(
    df: DataFrame, value: Column | str, schema_text: str, tagged_unions: bool = False
) -> DataFrame:
    """Validate each row's JSON ``value`` against a schema, without type coercion.

    Adds these columns:

    * ``errors``: a comma-separated list of 'FIELD:missing' for each missing field without a
      default and 'FIELD:type' for each type mismatch; 'not_object' if the value is not an object;
    * ``valid``: whether there are no errors;
    * ``record``: the typed fields, with defaults for missing ones; null unless valid;
    * ``defaulted_count``: the number of missing fields. Explicit nulls do not count as missing.

    With ``tagged_unions``, union values must use Avro's JSON encoding, such as
    ``{"int": 25}``. Fields that are not in the schema are ignored.
    """
    fields = parse_schema(schema_text).fields
    checks = [_FieldCheck(field, tagged_unions) for field in fields]
    violations = concat_ws(",", *(check.violation() for check in checks))
    errors = when(col("_given").isNull(), NOT_OBJECT).otherwise(violations)
    is_valid = col("errors") == ""
    missing_count_sql = " + ".join(
        f"int(_given.`{field.name}` IS NULL)" for field in fields
    )
    return (
        df.withColumn("_given", members(value, [field.name for field in fields]))
        .withColumn("_typed", struct(*(check.typed_value() for check in checks)))
        .withColumn("errors", errors)
        .select(
            *df.columns,
            "errors",
            is_valid.alias("valid"),
            when(is_valid, struct(*(check.final_value() for check in checks))).alias(
                "record"
            ),
            expr(missing_count_sql).alias("defaulted_count"),
        )
    )


@dataclass(frozen=True)
class _FieldCheck:
    """Cast and validation expressions for one field of the ``_given`` and ``_typed`` structs."""

    field: Field
    tagged_unions: bool

    def typed_value(self) -> Column:
        branches = self.field.schema.choices
        scalar_types = ("string", "boolean", "int", "long", "float", "double", "enum")
        if len(branches) != 1 or branches[0].kind not in scalar_types:
            raise SchemaError(
                f"field {self.field.name} is not a scalar or an optional scalar"
            )
        branch, raw_value = branches[0], self._given
        if self.tagged_unions and self.field.schema.kind == "union":
            raw_value = when(
                member_count(raw_value) == 1,
                members(raw_value, [branch.tag])[branch.tag],
            )
        if branch.kind == "enum":
            symbol = strict_cast(raw_value, "string")
            return when(symbol.isin(*branch.symbols), symbol).alias(self.field.name)
        return strict_cast(raw_value, branch.kind).alias(self.field.name)

    def violation(self) -> Column:
        name = self.field.name
        is_type_mismatch = self._typed.isNull()
        if self.field.schema.nullable:
            is_type_mismatch = is_type_mismatch & ~is_variant_null(self._given)
        missing_error = None if self.field.has_default else f"{name}:missing"
        return when(self._given.isNull(), missing_error).when(
            is_type_mismatch, f"{name}:type"
        )

    def final_value(self) -> Column:
        value = self._typed
        if self.field.default is not None:
            value = when(self._given.isNull(), default_value(self.field)).otherwise(
                value
            )
        return value.alias(self.field.name)

    @property
    def _given(self) -> Column:
        return col(f"_given.`{self.field.name}`")

    @property
    def _typed(self) -> Column:
        return col(f"_typed.`{self.field.name}`")
