"""Extract typed values from `variant` JSON documents using paths like `$.documento.tipo`.

Extracting an object or array from a variant rebuilds it, which costs about as much as parsing it.
These functions therefore look up values by full path and cast to `struct<>` when only the shape
matters. Callers that already have the string at a path can pass it as `text` to skip the lookup.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions.base import ColumnOrName, let
from ledgerwatch.functions.dates import parse_day
from ledgerwatch.functions.money import parse_scientific_amount, plain_amount

ATTACHMENT_SEPARATOR = " | "
STRING_MAP_ARRAY_TYPE = "array<map<string, string>>"


def is_object(value: ColumnOrName) -> Column:
    """Return whether the value is a JSON object."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def get_array_at(document: ColumnOrName, path: str) -> Column:
    """Return the array at `path`, or null if the value is not an array."""
    return F.try_variant_get(document, path, "array<variant>")


def _get_array_shape(document: ColumnOrName, path: str) -> Column:
    return F.try_variant_get(document, path, "array<struct<>>")


def list_size(value: ColumnOrName) -> Column:
    """Return the size of a JSON array, or null if the value is not an array."""
    return F.array_size(_get_array_shape(value, "$"))


def count_objects_at(document: ColumnOrName, path: str) -> Column:
    """Count the objects in the array at `path`, or return null if the value is not an array."""
    return F.array_size(F.array_compact(_get_array_shape(document, path)))


def get_leaf_type(value: ColumnOrName) -> Column:
    """Classify a non-object value as 'null', 'list', 'text', 'boolean' or 'number'."""
    scalar_types = F.create_map(
        F.lit("STRING"), F.lit("text"), F.lit("BOOLEAN"), F.lit("boolean")
    )
    return (
        F.when(F.is_variant_null(value), "null")
        .when(list_size(value).isNotNull(), "list")
        .otherwise(
            F.coalesce(scalar_types[F.schema_of_variant(value)], F.lit("number"))
        )
    )


def get_value_at(document: ColumnOrName, path: Column | str) -> Column:
    """Return the variant at `path`. A missing value is SQL null; a JSON null is a variant null."""
    return F.try_variant_get(document, path, "variant")


def text_at(document: ColumnOrName, path: str, text: Column | None = None) -> Column:
    """Return the string at `path`. Integers are cast to strings."""
    return F.try_variant_get(document, path, "string") if text is None else text


def get_integer_at(document: ColumnOrName, path: str) -> Column:
    """Return the JSON integer at `path`, or null for any other value."""
    value = get_value_at(document, path)
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def day_at(document: ColumnOrName, path: str, text: Column | None = None) -> Column:
    """Parse the dd/MM/yyyy date at `path`, returning null if it is invalid."""
    return parse_day(text_at(document, path, text))


def amount_at(document: ColumnOrName, path: str, text: Column | None = None) -> Column:
    """Parse the number or plain decimal string at `path` as an amount; null if invalid."""
    text = text_at(document, path, text)
    variant_type = F.when(
        text.contains("E"), F.schema_of_variant(get_value_at(document, path))
    )
    has_exponent = variant_type == "DOUBLE"
    return F.coalesce(
        plain_amount(text), F.when(has_exponent, parse_scientific_amount(text))
    )


def _group_by_key(listed: Column) -> Column:
    def group_values(objects: Column) -> Column:
        keys = F.array_distinct(F.flatten(F.transform(objects, F.map_keys)))
        entries = F.transform(
            keys,
            lambda key: F.struct(
                key, F.array_compact(F.transform(objects, lambda obj: obj[key]))
            ),
        )
        return F.map_filter(
            F.map_from_entries(entries), lambda _, values: F.size(values) > 0
        )

    return let(F.array_compact(listed), group_values)


def collect_values_by_key(document: ColumnOrName, path: str) -> Column:
    """Map each key in an array of objects to its non-null values as strings, in array order.

    Non-object elements are skipped. Returns null if the value at `path` is not an array.
    """
    return _group_by_key(F.try_variant_get(document, path, STRING_MAP_ARRAY_TYPE))


def merged_texts(listed: Column) -> Column:
    """Like `concat_values_by_key`, but for an array already read as `STRING_MAP_ARRAY_TYPE`."""
    single_object = F.when(F.array_size(listed) == 1, F.get(listed, 0))
    concatenated = F.transform_values(
        _group_by_key(listed),
        lambda _, values: F.array_join(values, ATTACHMENT_SEPARATOR),
    )
    return F.coalesce(
        F.map_filter(single_object, lambda _, value: value.isNotNull()), concatenated
    )


def concat_values_by_key(document: ColumnOrName, path: str) -> Column:
    """Like `collect_values_by_key`, but concatenate each key's values into one string."""
    return let(F.try_variant_get(document, path, STRING_MAP_ARRAY_TYPE), merged_texts)
