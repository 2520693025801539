"""Flattening JSON objects of unknown shape and depth into dotted names. Lists stay whole."""

from collections import defaultdict
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions.base import ColumnOrName, let, make_struct
from ledgerwatch.functions.json_values import is_object, get_value_at

_NODES_SCHEMA = "array<struct<path: array<string>, value: variant>>"

# Expressions cannot recurse or leave a loop early, so levels are opened in ever longer stretches.
# Together they pass the thousand levels that the JSON parser allows.
_TRAVERSAL_STEP_COUNTS = [3, 30, 1000]


def _object_entries(value: ColumnOrName) -> Column:
    return F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))


def _entries_to_nodes(members: Column, parent: Column) -> Column:
    return F.transform(
        members,
        lambda member: make_struct(
            path=F.concat(parent, F.array(member.key)), value=member.value
        ),
    )


def _expand_one_level(walk: Column, _: Column) -> Column:
    """Move the leaves among `walk.ahead` to `walk.leaves`, and its objects' members ahead."""
    below = F.transform(
        walk.ahead,
        lambda node: _entries_to_nodes(_object_entries(node.value), node.path),
    )
    return make_struct(
        leaves=F.concat(
            walk.leaves, F.filter(walk.ahead, lambda node: ~is_object(node.value))
        ),
        ahead=F.flatten(F.array_compact(below)),
    )


def _aggregate_while_pending(
    steps: Column, start: Column, take: Callable[[Column, Column], Column]
) -> Column:
    def unless_done(walk: Column, step: Column) -> Column:
        return F.when(F.size(walk.ahead) > 0, take(walk, step)).otherwise(walk)

    return F.aggregate(steps, start, unless_done)


def _collect_leaf_nodes(members: Column) -> Column:
    """The `path` and `value` of every leaf at or below the members of an object."""

    def open_levels(walk: Column, count: Column) -> Column:
        return _aggregate_while_pending(
            F.sequence(F.lit(1), count), walk, _expand_one_level
        )

    root = F.array().cast("array<string>")
    start = make_struct(
        leaves=F.array().cast(_NODES_SCHEMA), ahead=_entries_to_nodes(members, root)
    )
    return _aggregate_while_pending(
        F.lit(_TRAVERSAL_STEP_COUNTS), start, open_levels
    ).leaves


def _get_source_positions(path: Column, source: Column) -> Column:
    """For each name of a path, its place in that object of the JSON text `source`."""

    def descend(at: Column, name: Column) -> Column:
        place = F.array_position(F.json_object_keys(at.text), name)
        return make_struct(
            text=F.from_json(at.text, "map<string, string>")[name],
            places=F.concat(at.places, F.array(place)),
        )

    start = make_struct(text=source, places=F.array().cast("array<bigint>"))
    return F.aggregate(path, start, descend).places


def _to_dotted_key_entries(nodes: Column, source: Column | None) -> Column:
    def key(node: Column) -> Column:
        return F.array_join(node.path, ".")

    def order(node: Column) -> Column:
        if source is None:
            return node.path
        return make_struct(
            places=_get_source_positions(node.path, source), path=node.path
        )

    def is_last(node: Column) -> Column:
        return F.forall(
            nodes,
            lambda rival: (key(rival) != key(node)) | (order(rival) <= order(node)),
        )

    all_differ = F.size(F.array_distinct(F.transform(nodes, key))) == F.size(nodes)
    counting = F.when(all_differ, nodes).otherwise(F.filter(nodes, is_last))
    return F.transform(
        counting, lambda node: make_struct(key=key(node), value=node.value)
    )


def _flatten_entries(members: Column, source: Column | None) -> Column:
    def flatten(found: Column) -> Column:
        deep = let(
            _collect_leaf_nodes(found),
            lambda nodes: _to_dotted_key_entries(nodes, source),
        )
        return F.when(F.exists(found.value, is_object), deep).otherwise(found)

    return let(members, flatten)


def leaves(record: ColumnOrName, source: Column) -> Column:
    """An object as an array of structs with a dotted `key` and its `value`; else null.

    If a dotted name gives two leaves one key, the later counts. A variant sorts its names, so
    then, and only then, the record's JSON text `source` is read for their order.
    """
    return _flatten_entries(_object_entries(record), source)


def _may_have_extra_fields(record: ColumnOrName, known: Collection[str]) -> Column:
    """A quick look at the names in a record and in its known objects, which spares most records."""
    expected = defaultdict(list)
    for dotted in known:
        names = dotted.split(".")
        for depth, name in enumerate(names):
            expected[".".join(["$", *names[:depth]])].append(name)

    found = F.lit(False)
    for path, names in expected.items():
        present = F.map_keys(F.try_variant_get(record, path, "map<string, struct<>>"))
        has_others = F.array_size(F.array_except(present, F.lit(names))) > 0
        found |= F.coalesce(has_others, get_value_at(record, path).isNotNull())
    return found


def further_fields(record: ColumnOrName, known: Collection[str]) -> Column:
    """A map from dotted name to text of a record's leaves outside the `known` ones; else null."""

    def unknown(entries: Column) -> Column:
        return F.filter(entries, lambda entry: ~entry.key.isin(*known))

    further = F.map_from_entries(
        unknown(_flatten_entries(unknown(_object_entries(record)), None))
    )
    as_text = F.transform_values(further, lambda _, value: value.try_cast("string"))
    return F.when(_may_have_extra_fields(record, known), as_text)
