"""Column expressions for parsing loosely typed JSON values.

Spark reads any JSON value into a string field as its raw text, which is indistinguishable from a
string with the same content. Before a document is parsed, `mark_ambiguous_strings` therefore adds a
marker prefix to strings that start like another JSON type. The other functions expect values parsed
from the marked text.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorebook.functions.values import let

# By default, Spark's parser rejects deep nesting, long numbers and very long strings.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)

STRING_MARKER = "\0"
# In valid JSON, an unescaped quote before these characters always opens a string.
AMBIGUOUS_STRING_START_PATTERN = (
    r'"(?=[\[{0-9-]|true"|false"|\\u00(?:00|2[dD]|3[0-9]|[57][bB]))(?<!\\")'
)
NON_STRING_PATTERN = r"\A(?:[\[{0-9-]|(?:true|false)\z)"
MARKED_STRING_START_PATTERN = r'"(?<!\\")\\u0000'

INT_RANGE = -(2**31), 2**31 - 1


def mark_ambiguous_strings(json_text: Column) -> Column:
    """Add the marker to strings that start like another JSON type or with the marker itself."""
    return F.regexp_replace(json_text, AMBIGUOUS_STRING_START_PATTERN, r'"\\u0000')


def strip_string_marker(text: Column) -> Column:
    """Remove the marker prefix from a string or key, if present."""
    return F.when(text.startswith(STRING_MARKER), F.substr(text, F.lit(2))).otherwise(
        text
    )


def text_field(value: Column) -> Column:
    """Return the original string, null for null or an empty array, and JSON text otherwise."""
    first_code_point = F.ascii(value)
    return (
        F.when(~first_code_point.isin(*map(ord, (STRING_MARKER, "[", "{"))), value)
        .when(first_code_point == ord(STRING_MARKER), F.substr(value, F.lit(2)))
        .when(
            ~value.rlike(r"\A\[\s*\]\z"),
            F.regexp_replace(value, MARKED_STRING_START_PATTERN, '"'),
        )
    )


def extract_person_name(person: Column) -> Column:
    """Extract the name from either a plain string or an object with a `name` field."""
    name = F.when(
        person.startswith("{"),
        F.from_json(person, "name STRING", UNLIMITED_JSON_OPTIONS)["name"],
    )
    return let(name.when(~person.rlike(NON_STRING_PATTERN), person), text_field)


def extract_numeric_fields(json_text: Column, keys: Iterable[str]) -> Column:
    """Parse the given `keys` of a JSON object into a struct of doubles; null for non-objects."""
    schema = ", ".join(f"{key} DOUBLE" for key in keys)
    return F.when(
        json_text.startswith("{"),
        F.from_json(json_text, schema, UNLIMITED_JSON_OPTIONS),
    )


def as_int(number: Column) -> Column:
    """Cast a whole number in any notation to int; null if fractional or out of the 32-bit range."""
    return F.when((number % 1 == 0) & number.between(*INT_RANGE), number.cast("int"))
