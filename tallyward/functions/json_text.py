"""Parse JSON strictly, and update one object member while preserving the others."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    concat_ws,
    from_json,
    json_array_length,
    lit,
    map_entries,
    regexp_replace,
    rlike,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    when,
)

# Line breaks inside a string can only come from `quote_number_list`, as `is_json` rejects them.
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "true",
}

# Parsing a value as a string loses its quoting. This sentinel prefix, absent from real data, tracks it.
NUMBER_MARKER = "\x7f#"

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_PATTERN = f'"{_STRING_CONTENT_PATTERN}"'
_VALID_STRINGS_PATTERN = r"""\A(?:[^"']++|"(?:[^"\\\x00-\x1f]++|\\.)*+")*+\z"""
# Each match is anchored to the previous one and skips string literals, so their contents are never modified.
_MEMBER_NUMBER_PATTERN = (
    rf'\G((?:[^":]++|{_STRING_PATTERN}|:(?!\s*+[-0-9]))*+:\s*+)([-+.0-9eE]++)'
)


def is_json(text: Column | str) -> Column:
    """Check that `text` is exactly one complete JSON value with no trailing content.

    Spark's parser accepts single quotes and raw control characters in strings, so those are checked separately.
    """
    is_single_value = json_array_length(concat(lit("["), text, lit(",0]"))).eqNullSafe(
        2
    )
    return is_single_value & rlike(text, lit(_VALID_STRINGS_PATTERN))


def read_json(text: Column | str, schema: str) -> Column:
    """Parse already validated JSON with `schema`. Members with a mismatched type become null."""
    return from_json(text, schema, _OPTIONS)


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse like `read_json`, but return null for malformed JSON, which `from_json` would partially parse."""
    return when(is_json(text), read_json(text, schema))


def quote_member_numbers(text: Column | str) -> Column:
    """Convert numeric members to marker-prefixed strings, so that `"ID": 1.50` is not normalized to 1.5."""
    return regexp_replace(text, _MEMBER_NUMBER_PATTERN, f'$1"{NUMBER_MARKER}$2"')


def quote_number_list(text: Column | str, member_name: str) -> Column:
    """Convert the array in `"<member_name>": [[1, 2]]` to a marker-prefixed string.

    Whenever Spark reads part of a document as text, it parses and reserializes every number in it, whereas
    strings are just copied.
    """
    array_pattern = r"\[[-+.0123456789eE,\[\] \t\r\n]*\]"
    end_lookahead = rf"(?=\s*+(?:\}}|,\s*+{_STRING_PATTERN}\s*+:))"
    return regexp_replace(
        text,
        rf'("{member_name}"\s*+:\s*+)({array_pattern}){end_lookahead}',
        f'$1"{NUMBER_MARKER}$2"',
    )


def unquote_numbers(value: Column | str) -> Column:
    """Undo number quoting at every nesting level of a value that was parsed as a string."""
    return regexp_replace(value, rf'\A{NUMBER_MARKER}|"{NUMBER_MARKER}([^"]*+)"', "$1")


def parse_json_members(text: Column | str) -> Column:
    """Parse an object into an ordered array of (`name`, `json`) structs. Non-objects return an empty array."""
    marked_text = regexp_replace(
        text, f'"({_STRING_CONTENT_PATTERN})"', f'"{NUMBER_MARKER}$1"'
    )

    def parse_member(entry: Column) -> Column:
        value = entry.value
        nested = regexp_replace(
            value, f'"{NUMBER_MARKER}({_STRING_CONTENT_PATTERN})"', '"$1"'
        )
        json = when(
            value.startswith(NUMBER_MARKER), to_json_string(_strip_marker(value))
        ).otherwise(nested)
        return struct(
            _strip_marker(entry.key).alias("name"),
            coalesce(json, lit("null")).alias("json"),
        )

    entries = map_entries(read_json(marked_text, "map<string, string>"))
    return coalesce(transform(entries, parse_member), array())


def get_member(members: Column | str, name: str) -> Column:
    """Return the JSON text of the last member called `name` in a `parse_json_members` result, or null."""
    return try_element_at(
        F.filter(members, lambda member: member["name"] == name), lit(-1)
    )["json"]


def build_object_prefix(members: Column | str, name: str) -> Column:
    """Serialize all `members` except `name` as an unclosed JSON object ending in `"<name>":`."""
    other_members = F.filter(members, lambda member: member["name"] != name)
    serialized = transform(
        other_members,
        lambda member: concat_ws(":", to_json_string(member["name"]), member["json"]),
    )
    return concat(lit("{"), concat_ws(",", serialized, lit(f'"{name}":')))


def to_json_string(text: Column | str) -> Column:
    """Serialize `text` as a JSON string literal, or as JSON `null` if it is null."""
    return btrim(to_json(array(text)), lit("[]"))


def _strip_marker(text: Column) -> Column:
    return substr(text, lit(len(NUMBER_MARKER) + 1))
