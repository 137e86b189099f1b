"""Helpers for JSON with no reliable schema: parse it once into a VARIANT, then check each value's type on access."""

from pyspark.sql import DataFrame

from tillwright.functions.sql import exprs, literal
from tillwright.session import ALLOW_DUPLICATE_KEYS_CONF, checkpointed, settings

_STRING_OR_INTEGER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(?<![\w.+-])(-?\d++)(?![.eE])'


def with_json_object(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into the VARIANT ``output_col``, or null unless it is exactly one complete JSON object.

    JSON allows duplicate keys, with the last value taking precedence. Spark only accepts them with a session config
    that ``build_session`` enables. Other sessions enable it temporarily while the rows are parsed and checkpointed.
    """
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_CONF) != "true":
        with settings(df.sparkSession, {ALLOW_DUPLICATE_KEYS_CONF: "true"}):
            return checkpointed(with_json_object(df, json_col, output_col))
    # The parser ignores trailing content after the first value. To detect it, wrap the input in an array with its
    # own hash as a sentinel, which parses as the second element only if the input is exactly one value.
    sentinel = f"CAST(xxhash64({json_col}) AS STRING)"
    parsed = df.select(
        "*",
        *exprs(
            _sealed=f"""try_parse_json(concat('[', {json_col}, ',"', {sentinel}, '"]'))"""
        ),
    )
    is_single_object = rf"try_variant_get(_sealed, '$[1]', 'string') = {sentinel} AND {json_col} RLIKE '\\A\\s*[{{]'"
    return parsed.select(
        *df.columns,
        *exprs(
            **{
                output_col: f"IF({is_single_object}, variant_get(_sealed, '$[0]'), NULL)"
            }
        ),
    )


def quote_json_integers(json_col: str) -> str:
    """Quote every integer in a valid JSON string so that parsing preserves its original representation."""
    return f"""regexp_replace({json_col}, {literal(_STRING_OR_INTEGER_PATTERN)}, '"$1$2"')"""


def get_field(variant: str, key: str) -> str:
    """Return the value at ``key``, or null if the variant is not an object or the key is missing."""
    return f"variant_get({variant}, {literal(f'$[{key!r}]')})"


def get_string(variant: str, key: str) -> str:
    """Return the JSON string at ``key``, or null for any other type."""
    value = get_field(variant, key)
    return f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS STRING), NULL)"


def get_as_text(variant: str, key: str) -> str:
    """Return the value at ``key`` as text (strings decoded, other types as JSON), or null if missing or JSON null."""
    return f"CAST({get_field(variant, key)} AS STRING)"


def get_array(variant: str, key: str) -> str:
    """Return the array at ``key``, or null for any other type."""
    return f"try_cast({get_field(variant, key)} AS ARRAY<VARIANT>)"


def transform_array_field(
    variant: str, key: str, lambda_params: str, lambda_body: str
) -> str:
    """Apply a SQL lambda to each element of the array at ``key``. Return an empty array for any other type."""
    return f"transform(coalesce({get_array(variant, key)}, array()), {lambda_params} -> {lambda_body})"
