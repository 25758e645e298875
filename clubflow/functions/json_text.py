"""Helpers for parsing JSON that may be truncated, inconsistently typed or of unknown schema.

Values are parsed as strings and cast afterwards, and arrays are parsed as arrays of JSON strings.
A type mismatch then affects only that value, whereas a typed parse would lose the whole array.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    map_entries,
    map_values,
    regexp_replace,
    substring,
    to_json,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

STRING_TYPE = StringType()
STRING_ARRAY_TYPE = ArrayType(StringType())

# Spark's parser accepts these two non-standard JSON extensions by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's parser converts decimals to doubles even when the target type is string. This is harmless except
# for numbers matching this pattern, which would lose precision or switch to scientific notation.
_LOSSY_NUMBER_PATTERN = (
    r"-?(?=\d{8}|\d+\.\d{9}|0\.000)(?:0|[1-9]\d*+)\.\d++(?:[eE][+-]?\d++)?"
)
_LOSSY_NUMBER_HINT_PATTERN = r"\.(?:(?<=\d{8}\.)|\d{9}|(?<!\d\d\.)000)"
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_LOSSY_NUMBER_PATTERN})[\d.eE+-]++)*+)({_LOSSY_NUMBER_PATTERN})'
# A Unicode noncharacter, reserved for internal use.
_NUMBER_SENTINEL = "\ufdd0"


def build_schema_from_paths(path_types: Mapping[str, DataType]) -> StructType:
    """Build a nested schema from a mapping of dotted paths to data types."""
    fields: dict[str, dict[str, DataType]] = {}
    for path, data_type in path_types.items():
        name, _, subpath = path.partition(".")
        fields.setdefault(name, {})[subpath] = data_type
    return StructType(
        [
            StructField(
                name,
                children[""] if "" in children else build_schema_from_paths(children),
            )
            for name, children in fields.items()
        ]
    )


def parse_json_lossless(
    text: Column, schema: DataType, options: Mapping[str, str] | None = None
) -> Column:
    """Apply `from_json` without losing numeric precision, for a schema whose leaf fields are strings.

    In the rare documents that need it, affected numbers are quoted and tagged with a sentinel during parsing.
    """
    tagged = from_json(
        regexp_replace(text, _NEXT_LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"'),
        schema,
        options,
    )
    untagged = regexp_replace(
        to_json(tagged), rf'\\"{_NUMBER_SENTINEL}([^\\]*)\\"|{_NUMBER_SENTINEL}', "$1"
    )
    lossless = when(text.rlike(_LOSSY_NUMBER_HINT_PATTERN), from_json(untagged, schema))
    return lossless.otherwise(from_json(text, schema, options))


def _wrap_in_envelope(text: Column) -> Column:
    # The parser stops after the first value and ignores trailing content. It only reaches the `closed`
    # field if `text` is one complete value, optionally followed by more object members.
    return concat(lit('{"root":'), text, lit(',"closed":true}'))


def _has_single_root(text: Column) -> Column:
    # Trailing object members pass the envelope check but are invalid inside an array.
    as_array = concat(lit("["), text, lit("]"))
    return text.rlike(r"\A[ \t\r\n]*[\[{]") & (json_array_length(as_array) == 1)


def _is_well_formed(text: Column) -> Column:
    return from_json(_wrap_in_envelope(text), "closed boolean", _STRICT_JSON_OPTIONS)[
        "closed"
    ]


def is_document(text: Column) -> Column:
    """Check whether the text is a single complete, valid JSON object or array. Never returns null."""
    return coalesce(_has_single_root(text) & _is_well_formed(text), lit(False))


def parse_document(text: Column, path_types: Mapping[str, DataType]) -> Column:
    """Parse the given paths into a struct under `root`, or return null if the text fails `is_document`.

    The empty path refers to the document itself. Only text that does not match the schema is parsed twice.
    """
    root_path_types = {
        f"root.{path}".rstrip("."): data_type for path, data_type in path_types.items()
    }
    schema = build_schema_from_paths(
        {**root_path_types, "closed": BooleanType(), "misfit": STRING_TYPE}
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"}

    def is_valid(parsed: Column) -> Column:
        matches_schema = parsed["misfit"].isNull() & parsed["closed"]
        return (matches_schema | _is_well_formed(text)) & _has_single_root(text)

    return get(
        F.filter(
            array(parse_json_lossless(_wrap_in_envelope(text), schema, options)),
            is_valid,
        ),
        0,
    )


def get_json_field(
    text: Column, name: str, data_type: DataType = STRING_TYPE
) -> Column:
    """Extract a top-level field from a JSON object."""
    return parse_json_lossless(text, StructType([StructField(name, data_type)]))[name]


def members(text: Column) -> Column:
    """Parse a JSON object into a map in source order. Strings are unquoted; other values remain JSON text."""
    return parse_json_lossless(text, MapType(STRING_TYPE, STRING_TYPE))


def parse_members_with_brackets(text: Column) -> Column:
    """Parse an object's members into `key`, `value` and `bracket` ('[' for arrays, '{' for objects)."""
    # Pad strings that could start with a bracket so they are not mistaken for arrays or objects.
    padded_values = map_values(members(regexp_replace(text, r'"(?=[\[{\\])', '" ')))
    return zip_with(
        map_entries(members(text)),
        padded_values,
        lambda entry, value: entry.withField("bracket", substring(value, 1, 1)),
    )


def lookup_first_value(keys: Column, values: Column, key: str) -> Column:
    """Return the value at the index of the first occurrence of `key` in `keys`, or null if absent."""
    return get(values, array_position(keys, key).cast("int") - 1)


def to_json_with_nulls(value: Column) -> Column:
    """Serialize to JSON with explicit nulls and microsecond precision. Zoned timestamps are written in UTC."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    return to_json(value, options)
