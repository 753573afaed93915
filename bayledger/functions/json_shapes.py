"""Extract the paths and types of a JSON document by breadth-first traversal within its row."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    flatten,
    instr,
    least,
    lit,
    lower,
    map_entries,
    octet_length,
    schema_of_variant,
    size,
    struct,
    substr,
    substring_index,
    transform,
    try_variant_get,
    when,
)

from bayledger.functions.binding import let
from bayledger.functions.json_values import (
    MAX_DEPTH,
    OVER_LIMIT,
    is_over_limit,
    parse_strict_json,
)

_PATH_TYPES_SCHEMA = "array<struct<json_path: string, json_type: string>>"
_PATH_VALUES_SCHEMA = "array<struct<json_path: string, value: variant>>"


def extract_json_path_types(text: Column) -> Column:
    """Return the distinct (json_path, json_type) pairs, or null if ``text`` is not strict JSON.

    Paths look like ``$.occupancy[].id``. The traversal goes as deep as Spark can parse. A document
    that exceeds the parser's limits is reported as ``$`` of type ``over_limit``, not skipped.
    """

    def traverse(document: Column) -> Column:
        initial_state = _make_traversal_state(
            array(struct(lit("$"), document)), array()
        )
        # Every level but the last opens a bracket, so the text length bounds the depth. Iterations
        # with no pending nodes are no-ops.
        levels = array_repeat(lit(0), least(octet_length(text), lit(MAX_DEPTH)) + 1)
        return aggregate(
            levels,
            initial_state,
            lambda state, _: when(
                size(state["pending"]) > 0, _traverse_next_level(state)
            ).otherwise(state),
            lambda state: state["found"],
        )

    over_limit_result = array(struct(lit("$"), lit(OVER_LIMIT))).cast(
        _PATH_TYPES_SCHEMA
    )
    return let(
        parse_strict_json(text),
        lambda document: when(document.isNotNull(), traverse(document)).when(
            is_over_limit(text), over_limit_result
        ),
    )


def _make_traversal_state(pending: Column, found: Column) -> Column:
    return struct(
        pending.cast(_PATH_VALUES_SCHEMA).alias("pending"),
        found.cast(_PATH_TYPES_SCHEMA).alias("found"),
    )


def _traverse_next_level(state: Column) -> Column:
    """Record the path and type of each pending node, and queue its children as the next level."""

    def expand_node(node: Column) -> Column:
        return struct(
            node["json_path"].alias("json_path"),
            node["value"].alias("value"),
            try_variant_get(node["value"], "$", "map<string, variant>").alias(
                "members"
            ),
            try_variant_get(node["value"], "$", "array<variant>").alias("elements"),
        )

    def get_path_type(node: Column) -> Column:
        scalar_type = let(
            schema_of_variant(node["value"]),
            lambda variant_type: when(variant_type == "VOID", "null")
            .when(variant_type.isin("STRING", "BOOLEAN"), lower(variant_type))
            .otherwise("number"),
        )
        json_type = (
            when(node["members"].isNotNull(), "object")
            .when(node["elements"].isNotNull(), "array")
            .otherwise(scalar_type)
        )
        return struct(
            node["json_path"].alias("json_path"), json_type.alias("json_type")
        )

    def get_children(node: Column) -> Column:
        def make_child(value: Column, *path_suffix: Column) -> Column:
            return struct(
                concat(node["json_path"], *path_suffix).alias("at"),
                value.alias("value"),
            )

        members = map_entries(node["members"])
        return coalesce(
            transform(
                members,
                lambda member: make_child(member["value"], lit("."), member["key"]),
            ),
            transform(node["elements"], lambda element: make_child(element, lit("[]"))),
            array(),
        )

    return let(
        transform(state["pending"], expand_node),
        lambda nodes: _make_traversal_state(
            flatten(transform(nodes, get_children)),
            _deduplicate_path_types(
                concat(state["found"], transform(nodes, get_path_type))
            ),
        ),
    )


def _deduplicate_path_types(path_types: Column) -> Column:
    """Deduplicate the pairs as strings, since Spark hashes strings but compares structs pairwise."""
    serialized = transform(
        path_types, lambda s: concat_ws(" ", s["json_type"], s["json_path"])
    )
    return transform(
        array_distinct(serialized),
        lambda s: struct(substr(s, instr(s, " ") + 1), substring_index(s, " ", 1)),
    )
