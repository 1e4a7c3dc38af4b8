"""JSON message encoding and decoding as Spark column expressions.

Decoding parses each message once into a VARIANT (``try_parse_json``) and
reads fields by name with their JSON type, all inside the JVM: a field is
taken only when its JSON type fits (a string for text, a number or a numeric
string for measures), otherwise it is null. Nothing raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGRAL_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DIGITS_TEXT = r"^[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_LOCAL_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
# Timestamps are sent as ISO-8601 local time with six fraction digits.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# White space that JSON allows before a value.
_SPACE = " \t\n\r"


def message_text(value: str = "value") -> Column:
    """The message bytes decoded as UTF-8 text (null stays null)."""
    return F.col(value).cast("string")


def with_parsed_object(df: DataFrame, text: str) -> DataFrame:
    """Add ``obj``: column ``text`` parsed as one JSON object (VARIANT), else null.

    The parse is produced by a one-element ``explode``. Filters on values
    derived from ``obj`` cannot be pushed below that generator, so each
    message is parsed exactly once instead of once per filter reference. Of a
    repeated key the last value counts; the session is set to allow them.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value. Inside an array that goes on, text after the object is an error,
    # unless it is the end mark itself; no text holds its own hash.
    end = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), F.col(text), F.lit(',"'), end, F.lit('"]'))
    parsed = df.select("*", F.explode(F.array(F.try_parse_json(wrapped))).alias("_parsed"))
    alone = F.try_variant_get("_parsed", "$[1]", "string") == end
    is_object = F.ltrim(F.col(text), F.lit(_SPACE)).startswith("{")
    return parsed.select(*df.columns, F.when(is_object & alone, F.variant_get("_parsed", "$[0]", "variant")).alias("obj"))


def with_fields(df: DataFrame, obj: str, fields: list[str]) -> DataFrame:
    """Add, per top-level field, its value as a VARIANT (``_v_<f>``) and its JSON type (``_t_<f>``).

    The type is STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID (JSON
    null), OBJECT or ARRAY; both columns are null for a missing field. Each
    field is looked up once, which keeps the generated code of wide decoders
    small enough for whole-stage code generation.
    """
    staged = df.select("*", *[F.variant_get(F.col(obj), f"$.{f}", "variant").alias(f"_v_{f}") for f in fields])
    return staged.select("*", *[F.schema_of_variant(F.col(f"_v_{f}")).alias(f"_t_{f}") for f in fields])


def _v(field: str) -> Column:
    return F.col(f"_v_{field}")


def _t(field: str) -> Column:
    return F.col(f"_t_{field}")


def text_field(field: str) -> Column:
    """A JSON string, exactly as sent; any other JSON type is null."""
    return F.when(_t(field) == "STRING", F.variant_get(_v(field), "$", "string"))


def _numeric(t: Column) -> Column:
    return t.isin(*INTEGRAL_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def integer_field(field: str, spark_type: str = "int", digits_only_text: bool = False) -> Column:
    """A JSON integer, or a string of an integer; null otherwise (also on overflow)."""
    t = _t(field)
    s = F.variant_get(_v(field), "$", "string")
    pattern = DIGITS_TEXT if digits_only_text else INTEGER_TEXT
    whole_decimal = t.startswith("DECIMAL(") & t.endswith(",0)")
    return (F.when(t.isin(*INTEGRAL_TYPES) | whole_decimal, F.try_variant_get(_v(field), "$", spark_type))
            .when((t == "STRING") & s.rlike(pattern), s.try_cast(spark_type)))


def number_field(field: str) -> Column:
    """A JSON number or a numeric string as a double; null otherwise."""
    t = _t(field)
    s = F.trim(F.variant_get(_v(field), "$", "string"))
    return (F.when(_numeric(t), F.try_variant_get(_v(field), "$", "double"))
            .when((t == "STRING") & s.rlike(NUMBER_TEXT), s.try_cast("double")))


def date_field(field: str) -> Column:
    """A 'YYYY-MM-DD' string as a date; any other form is null."""
    s = text_field(field)
    return F.when(s.rlike(ISO_DATE_TEXT), s.try_cast("date"))


def local_timestamp_field(field: str) -> Column:
    """An ISO-8601 local date-time string, with or without a fraction, as timestamp_ntz."""
    s = text_field(field)
    return F.when(s.rlike(ISO_LOCAL_TIMESTAMP_TEXT), s.try_cast("timestamp_ntz"))


def encode_object(fields: dict[str, Column]) -> Column:
    """A flat JSON object with the given keys; nulls are written as JSON null."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]), {"ignoreNullFields": "false"})
