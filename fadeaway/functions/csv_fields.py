"""Strict parsing of individual CSV lines.

Spark's CSV reader matches columns by position and silently repairs malformed quoting. Downloads can have
reordered columns or be truncated, so each line is validated against RFC 4180 and split into an array instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_UNTERMINATED_RECORD = rf'^(?:{_FIELD},)*+"[^"]*+(?:""[^"]*+)*+\z'
_BOM_OR_TRAILING_CR = r"^\uFEFF|\r\z"
_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_DECIMAL = rf"^ *+{_MANTISSA}(?:[eE][+-]?\d++)? *+\z"
_SHORT_EXPONENT_DECIMAL = rf"^ *+{_MANTISSA}(?:[eE][+-]?\d\d?)? *+\z"
_PLAIN_INTEGER = r"^ *+[+-]?\d++(?:\.0*+)? *+\z"


def strip_line(line: str) -> Column:
    """Strip the leading byte-order mark and trailing carriage return from a line."""
    has_bom_or_cr = f"startswith({line}, '\\uFEFF') OR endswith({line}, '\\r')"
    return F.expr(
        f"if({has_bom_or_cr}, regexp_replace({line}, r'{_BOM_OR_TRAILING_CR}', ''), {line})"
    )


def ends_inside_quotes(line: str) -> Column:
    """Check whether a line is a valid record prefix that ends in an unterminated quoted field."""
    return F.expr(
        f"""contains({line}, '"') AND {line} RLIKE r'{_UNTERMINATED_RECORD}'"""
    )


def split_record(line: str) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is invalid."""
    return F.expr(f"""
        CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',')
            WHEN {line} RLIKE r'{_RECORD}' THEN transform(
                regexp_extract_all({line} || ',', r'({_FIELD}),'),
                raw -> if(startswith(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw))
        END
        """)


def _is_integer_sql(decimal: str) -> str:
    """Build SQL that checks for an integer by its digits, since a cast would round away a tiny fraction."""
    integer_digits = rf"length(regexp_extract({decimal}, r'^[ +-]*(\d*)'))"
    exponent = (
        rf"coalesce(try_cast(regexp_extract({decimal}, r'[eE]([+-]?\d+)') AS INT), 0)"
    )
    significant_digits = (
        rf"length(trim(TRAILING '0' FROM regexp_replace({decimal}, r'[eE].*|\D', '')))"
    )
    return f"{significant_digits} <= greatest({integer_digits} + {exponent}, 0)"


def parse_field(text: str, data_type: str) -> Column:
    """Parse a field as ``string``, ``double``, ``int`` or ``bigint``; return null if it is empty or invalid."""
    if data_type == "string":
        return F.expr(f"nullif({text}, '')")
    if data_type == "double":
        number = f"try_cast({text} AS DOUBLE)"
        is_valid = f"{text} RLIKE r'{_DECIMAL}' AND abs({number}) < double('inf')"
        return F.expr(f"CASE WHEN {is_valid} THEN {number} END")
    # Exports write IDs as 203999.0. Casting through a decimal preserves precision for IDs above 2^53.
    number = f"try_cast({text} AS DECIMAL(38, 18))"
    is_valid = f"{text} RLIKE r'{_PLAIN_INTEGER}' OR {text} RLIKE r'{_SHORT_EXPONENT_DECIMAL}' AND {_is_integer_sql(text)}"
    return F.expr(f"CASE WHEN {is_valid} THEN try_cast({number} AS {data_type}) END")
