"""SQL expressions for strict parsing of JSON string columns."""

from riskframe.functions.sql import INFINITY, let_binding, literal

_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'broken')"
)

# Matches a whole string that is a decimal number with an optional sign and exponent.
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Maps each column type to a regex of the variant types it accepts, using Spark's type names.
_ACCEPTED_TYPES = {
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
    "string": "^STRING",
}


def parse_json_strict(text: str, data_type: str) -> str:
    """Parse ``text`` as exactly one JSON value of ``data_type``, returning NULL otherwise.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an envelope that ends with its own hash, which the parser only reaches if nothing trails.
    """
    envelope = f"""concat('{{"items":[', {text}, '],"seal":', xxhash64({text}), '}}')"""
    schema = literal(f"items array<{data_type}>, seal bigint, broken string")
    is_valid = f"_read.broken IS NULL AND _read.seal = xxhash64({text}) AND size(_read.items) = 1"
    parsed = f"from_json({envelope}, {schema}, {_STRICT_OPTIONS})"
    return let_binding("_read", parsed, f"IF({is_valid}, get(_read.items, 0), NULL)")


def parse_finite_double(text: str) -> str:
    """Parse ``text`` as a double, returning NULL unless it is a finite decimal number."""
    parsed = f"try_cast({text} AS double)"
    is_valid = (
        f"{text} RLIKE {literal(_DECIMAL_PATTERN)} AND abs({parsed}) < {INFINITY}"
    )
    return f"IF({is_valid}, {parsed}, NULL)"


def get_typed_field(record: str, field: str, data_type: str) -> str:
    """Extract a field from a variant object; NULL if it is missing or has another JSON type."""
    path = literal(f'$["{field}"]')
    actual_type = f"schema_of_variant(try_variant_get({record}, {path}))"
    value = f"try_variant_get({record}, {path}, '{data_type}')"
    return f"IF({actual_type} RLIKE '{_ACCEPTED_TYPES[data_type]}', {value}, NULL)"
