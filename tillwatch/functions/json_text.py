"""Strict parsing of JSON objects in string columns. Malformed input yields null, never an error."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    length,
    lit,
    map_entries,
    map_values,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Captures everything up to the next number outside a string literal, and then that number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([-+.0-9eE]++)'

# Matches an unsigned, finite double as Spark serializes it.
_PLAIN_DOUBLE_PATTERN = r"(?:0|[1-9][0-9]{0,14}+)\.[0-9]{1,20}+(?:E-?[0-9]{1,2}+)?+"

# Key of the end-of-input sentinel object. Struct schemas must include it as a field.
_END_SENTINEL = "_end_of_text"


def _parse_object(json_col: Column, schema: str) -> Column:
    # Spark's parser ignores content after the first value. Wrapping the input in an array with a
    # trailing sentinel forces a full parse. The input cannot forge the sentinel, as it would have
    # to contain its own hash.
    checksum = xxhash64(json_col).cast("string")
    wrapped = concat(
        lit("["), json_col, lit(f',{{"{_END_SENTINEL}":"'), checksum, lit('"}]')
    )

    def unwrap(pair: Column) -> Column:
        return when(
            (size(pair) == 2) & (get(pair, 1)[_END_SENTINEL] == checksum), pair[0]
        )

    return transform(
        array(from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)), unwrap
    )[0]


def _quote_numbers(json_col: str) -> Column:
    return regexp_replace(json_col, _NEXT_NUMBER_PATTERN, '$1"$2"')


def parse_object_fields(json_col: str, keys: Iterable[str]) -> Column:
    """Parse ``keys`` into a struct of variants, or null unless the input is a single JSON object.

    A missing key yields a null field, whereas a JSON null yields a variant null.
    """
    fields = ", ".join(f"`{key}`: variant" for key in keys)
    return _parse_object(col(json_col), f"struct<{fields}, {_END_SENTINEL}: string>")


def parse_raw_values(json_col: str) -> Column:
    """Parse a JSON object into a map of strings, preserving numbers exactly as written."""
    return _parse_object(_quote_numbers(json_col), "map<string, string>")


def is_whole_number(number: Column) -> Column:
    """Check whether a JSON number literal is integral, inspecting its digits to avoid rounding."""
    integer, fraction, exponent = (
        regexp_extract(number, r"([0-9]++)\.?([0-9]*+)[eE]?(.*)", group)
        for group in (1, 2, 3)
    )
    significant_length = length(rtrim(concat(integer, fraction), lit("0")))
    shift = coalesce(exponent.try_cast("double"), lit(0))
    return (significant_length == 0) | (significant_length <= length(integer) + shift)


def variant_to_double(variant: Column | str) -> Column:
    """Convert a numeric variant to a double. Other types yield null, even numeric strings."""
    return to_json(variant).try_cast("double")


def extract_doubles(json_col: str, keys: Sequence[str]) -> Column:
    """Extract the values of ``keys`` as an array of doubles.

    Equivalent to applying ``variant_to_double`` to each field of ``parse_object_fields``. A regex
    fast path skips JSON parsing if the input has exactly those keys in order, all plain doubles.
    """
    entries_pattern = ",".join(rf'"\Q{key}\E":{_PLAIN_DOUBLE_PATTERN}' for key in keys)
    use_fast_path = col(json_col).rlike(rf"\A\{{{entries_pattern}\}}\z")
    regex_values = regexp_extract_all(json_col, lit('":([^,}]++)')).try_cast(
        "array<double>"
    )
    parsed_values = transform(
        array(parse_object_fields(json_col, keys)),
        lambda obj: array(*(variant_to_double(obj[field]) for field in keys)),
    )
    return when(use_fast_path, regex_values).otherwise(parsed_values[0])


def variant_to_string(variant: str) -> Column:
    """Return the value of a string variant, or null for numbers and all other types."""
    return expr(f"IF(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)")


def has_entries(json_col: str) -> Column:
    """Check whether the input is a JSON object with at least one key."""
    return coalesce(
        size(_parse_object(col(json_col), "map<string, string>")) > 0, lit(False)
    )


def format_entries(json_col: str) -> Column:
    """Format a JSON object's entries as ``key: value``, preserving order and number formatting."""
    parsed = _parse_object(col(json_col), "map<string, string>")
    raw_values = parse_raw_values(json_col)

    def format_entry(entry: Column, raw_value: Column) -> Column:
        value = when(entry.value.rlike(r"^[\[{]"), entry.value).otherwise(raw_value)
        return concat(entry.key, lit(": "), coalesce(value, lit("null")))

    return zip_with(map_entries(parsed), map_values(raw_values), format_entry)
