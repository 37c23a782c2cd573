"""Recursive reference implementations of tool call ordering and schema validation, for checking the Spark versions."""

import operator
import re
from functools import cache

_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
_LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "multipleOf": ("number", lambda value, rule: value % rule == 0),
    "minLength": ("string", lambda value, rule: len(value) >= rule),
    "maxLength": ("string", lambda value, rule: len(value) <= rule),
    "pattern": ("string", lambda value, rule: re.search(rule, value)),
    "minItems": ("array", lambda value, rule: len(value) >= rule),
    "maxItems": ("array", lambda value, rule: len(value) <= rule),
    "uniqueItems": (
        "array",
        lambda value, rule: not rule or len(set(map(repr, value))) == len(value),
    ),
    "minProperties": ("object", lambda value, rule: len(value) >= rule),
    "maxProperties": ("object", lambda value, rule: len(value) <= rule),
}


def reference_call_order(dependencies: dict[str, list[str]]) -> list[tuple]:
    """Return the ordered (kind, id, problems) entries of a log with one call per message and one result per call."""
    call_ids = list(dependencies)

    def find_ancestors(call: str) -> set[str]:
        visited, stack = set(), [call]
        while stack:
            unvisited = set(dependencies.get(stack.pop(), ())) - visited
            visited |= unvisited
            stack += unvisited
        return visited

    @cache
    def rank(call: str) -> tuple[int, int]:
        valid_dep_ranks = [
            rank(dep)
            for dep in dependencies[call]
            if dep in dependencies and call not in find_ancestors(dep)
        ]
        return max(
            [
                (call_ids.index(call), 0),
                *[(anchor, depth + 1) for anchor, depth in valid_dep_ranks],
            ]
        )

    entries = []
    for turn, call in enumerate(call_ids):
        problems = {
            "unknown_reference": set(dependencies[call]) - dependencies.keys(),
            "cyclic_reference": call in find_ancestors(call),
        }
        entries.append(((turn, -1), "message", None, []))
        entries.append(
            (
                (*rank(call), turn),
                "call",
                call,
                [name for name, detected in problems.items() if detected],
            )
        )
        entries.append(((*rank(call), turn), "result", call, []))
    return [entry[1:] for entry in sorted(entries)]


def reference_schema_violations(
    value, schema, root_schema, path: str = "$"
) -> set[str]:
    if isinstance(schema, bool):
        return set() if schema else {f"forbidden:{path}"}

    def matches(subschema) -> bool:
        return not reference_schema_violations(value, subschema, root_schema, path)

    json_type = _TYPES.get(type(value), "number")
    violations = set()
    validators = {
        "type": lambda rule: rule == json_type
        or (rule == "integer" and json_type == "number" and value % 1 == 0),
        "enum": lambda rule: repr(value) in map(repr, rule),
        "const": lambda rule: repr(value) == repr(rule),
        "anyOf": lambda rule: any(map(matches, rule)),
        "oneOf": lambda rule: sum(map(matches, rule)) == 1,
        "not": lambda rule: not matches(rule),
        "if": lambda rule: matches(
            schema.get("then" if matches(rule) else "else", True)
        ),
    }
    for keyword, rule in schema.items():
        target_type, check = _LIMITS.get(keyword, (None, None))
        if (target_type == json_type and not check(value, rule)) or (
            keyword in validators and not validators[keyword](rule)
        ):
            violations.add(f"{keyword}:{path}")
    children = [(value, subschema, path) for subschema in schema.get("allOf", ())]
    if "$ref" in schema:
        children.append(
            (value, root_schema["$defs"][schema["$ref"].split("/")[-1]], path)
        )
    if json_type == "object":
        violations |= {
            f"required:{path}.{name}"
            for name in schema.get("required", ())
            if name not in value
        }
        declared, fallback = schema.get("properties", {}), schema.get(
            "additionalProperties", True
        )
        children += [
            (child, declared.get(name, fallback), f"{path}.{name}")
            for name, child in value.items()
        ]
    if json_type == "array":
        declared, fallback = dict(enumerate(schema.get("prefixItems", ()))), schema.get(
            "items", True
        )
        children += [
            (child, declared.get(index, fallback), f"{path}[{index}]")
            for index, child in enumerate(value)
        ]
    return violations.union(
        *[
            reference_schema_violations(child, subschema, root_schema, child_path)
            for child, subschema, child_path in children
        ]
    )
