"""Column expressions for JSON strings and parsed VARIANT values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    lit,
    map_entries,
    parse_json,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# These are valid unescaped in a JSON string, but some readers treat them as line terminators.
UNICODE_LINE_BREAKS = ("\u0085", "\u2028", "\u2029")

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that they are evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it,
    which would parse a document once per predicate. A generator acts as an optimization barrier.
    """
    record = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(record)))


def with_parsed_json(df: DataFrame, text: Column) -> DataFrame:
    """Add the ``document`` column read by ``json_field_sql``; null unless ``text`` is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash appended as a sentinel. The sentinel is parsed as the second
    element only if there is no trailing content.
    """
    sentinel = xxhash64(text)
    parsed = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    is_valid = try_variant_get("document", "$[1]", "bigint") == sentinel
    return with_columns_evaluated_once(df, document=parsed).withColumn(
        "document", when(is_valid, col("document"))
    )


def json_field_sql(path: str) -> str:
    """Return SQL that extracts the VARIANT at a dotted path in ``document``; null only if the path is missing."""
    return f"try_variant_get(document, '$[0].{path}')"


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is a JSON object. Assumes valid JSON."""
    return text.rlike(r"\A\s*+\{")


def to_single_line_json(text: Column) -> Column:
    """Collapse valid JSON to a single line without reserializing its values."""
    line = regexp_replace(text, r"[\r\n]\s*+", "")
    for character in UNICODE_LINE_BREAKS:
        line = replace(line, lit(character), lit(f"\\u{ord(character):04x}"))
    return line


def json_skeleton(text: Column) -> Column:
    """Normalize valid JSON by replacing string values with empty strings and numbers with 0.

    Documents with the same fields and types share a skeleton, so schema inspection only needs to
    run once per skeleton.
    """
    key_pattern = rf'"{_STRING_CONTENT}"\s*+:'
    string_pattern = rf'\G(?<kept>(?:[^"]++|{key_pattern})*+)"{_STRING_CONTENT}"'
    number_pattern = rf'\G(?<kept>(?:[^"\d-]++|"{_STRING_CONTENT}")*+)[\d-][\d.eE+-]*+'
    return regexp_replace(
        regexp_replace(text, string_pattern, '${kept}""'), number_pattern, "${kept}0"
    )


def extract_typed_paths(object_text: Column) -> Column:
    """Return the distinct (path, json_type) pairs for all values in a JSON object, at any depth.

    Field names are joined with ``.``, and array elements append ``[]`` to the array's path.
    """

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_fields(prefix: Column, value: Column) -> Column:
        entries = map_entries(value.try_cast("map<string, variant>"))
        return transform(
            entries,
            lambda entry: make_node(concat(prefix, entry["key"]), entry["value"]),
        )

    def get_children(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        elements = transform(
            value.try_cast("array<variant>"),
            lambda x: make_node(concat(path, lit("[]")), x),
        )
        return coalesce(get_fields(concat(path, lit(".")), value), elements, array())

    def to_typed_path(node: Column) -> Column:
        return struct(
            node["path"].alias("path"), json_type(node["value"]).alias("json_type")
        )

    def visit_level(acc: Column, _: Column) -> Column:
        seen = array_union(acc["seen"], transform(acc["level"], to_typed_path))
        return struct(
            flatten(transform(acc["level"], get_children)).alias("level"),
            seen.alias("seen"),
        )

    initial_state = struct(get_fields(lit(""), parse_json(object_text)), array()).cast(
        "struct<level: array<struct<path: string, value: variant>>,"
        " seen: array<struct<path: string, json_type: string>>>"
    )
    depth_bound = regexp_count(object_text, lit(r"[\[{]"))
    return aggregate(
        sequence(lit(1), depth_bound),
        initial_state,
        visit_level,
        lambda acc: acc["seen"],
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a VARIANT: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    first_char = substring(to_json(value), 1, 1)
    return (
        when(first_char.isNull() | (first_char == "n"), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
