"""Strict JSON parsing with Spark's variant type, which distinguishes ``12``, ``12.0`` and ``"12"``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON allows duplicate object keys, but Spark only accepts them with this setting. It is enabled
# if the session has not set it; an explicit value is never overridden.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def with_parsed_json(df: DataFrame, output_col: str, json_text: Column) -> DataFrame:
    """Parse ``json_text`` into a variant column; null unless the whole string is one valid JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    string is wrapped in an array with its hash as a sentinel, which must parse as the second element.
    """
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    sentinel = F.xxhash64("_text")
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), "_text", F.lit(","), sentinel, F.lit("]"))
    )
    is_fully_parsed = F.try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    return (
        df.withColumn("_text", json_text)
        .withColumn("_sealed", wrapped_json)
        .withColumn(
            output_col,
            F.when(is_fully_parsed, F.try_variant_get("_sealed", "$[0]", "variant")),
        )
        .drop("_text", "_sealed")
    )


def is_json_true(value: Column) -> Column:
    """Check whether a variant is the JSON literal ``true``, as opposed to ``1`` or ``"true"``."""
    return (
        (F.schema_of_variant(value) == "BOOLEAN") & value.try_cast("boolean")
    ).eqNullSafe(True)


def is_json_integer(value: Column, json_text: Column, path: str) -> Column:
    """Check whether ``value``, located at ``path`` in ``json_text``, is an integer literal.

    Beyond 64 bits the variant type does not distinguish integers from fractional numbers, so the
    JSON text is checked instead.
    """
    variant_type = F.schema_of_variant(value)
    is_integer_literal = (variant_type != "STRING") & F.get_json_object(
        json_text, path
    ).rlike(r"\A-?[0-9]+\z")
    return value.isNotNull() & (
        (variant_type == "BIGINT") | is_integer_literal
    ).eqNullSafe(True)
