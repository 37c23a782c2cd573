"""JSON Schema validation, with both values and schemas given as variant columns parsed from canonical JSON.

=========  ===========================================================================================
any value  ``type``, ``enum``, ``const``, ``allOf``, ``anyOf``, ``oneOf``, ``not``, ``if``, and ``$ref``
numbers    ``minimum``, ``maximum``, ``exclusiveMinimum``, ``exclusiveMaximum``, ``multipleOf``
strings    ``minLength``, ``maxLength``, ``pattern``
arrays     ``minItems``, ``maxItems``, ``uniqueItems``, ``prefixItems``, ``items``
objects    ``minProperties``, ``maxProperties``, ``required``, ``properties``, ``additionalProperties``
=========  ===========================================================================================

Numbers are compared as doubles, patterns use Java regex syntax, and references are JSON Pointers into the same schema.
No rule is silently skipped: an unknown keyword, or a supported one in a form that cannot be evaluated, is reported as
an ``unsupported_keyword`` violation. Schemas are treated as data, so the query plan is the same for any number of tools.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.llm.expressions import let

# Keywords that annotate values or hold subschemas for other keywords, and impose no constraints themselves.
ANNOTATIONS = (
    "$comment $defs $id $schema contentEncoding contentMediaType default definitions deprecated description "
    "discriminator else examples format readOnly then title writeOnly"
).split()
_BRANCHING_KEYWORDS = ("anyOf", "oneOf", "not", "if")
_MAX_NESTING_DEPTH = 1_000
# JSON types by the first character of a value; any other character indicates a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# A scope identifies the branches enclosing a check, outermost first. A finding with ``branches`` represents a
# branching keyword, which is resolved after all checks in those scopes have been evaluated.
_CHECKS_TYPE = "array<struct<scope: string, path: string, value: variant, schema: variant, refs: array<string>>>"
_FINDINGS_TYPE = "array<struct<scope: string, keyword: string, path: string, branches: array<string>>>"
_STATE_TYPE = f"struct<pending: {_CHECKS_TYPE}, found: {_FINDINGS_TYPE}>"
_FIELDS = "map<string, variant>"
_ITEMS = "array<variant>"


def find_schema_violations(
    value: Column, schema: Column, is_exempt: Callable[[Column], Column]
) -> Column:
    """Return the sorted, distinct schema violations as ``keyword:path``, such as ``type:$.filters[0].year``.

    A failed branching keyword such as ``anyOf`` counts as one violation, regardless of the errors in its branches.
    Values whose JSON text satisfies ``is_exempt`` match any schema. A null value or schema has no violations.
    """

    def advance(state: Column, step: Column) -> Column:
        def build_node(check: Column, index: Column) -> Column:
            text = F.to_json(check["value"])
            rules = F.coalesce(
                _try_cast_variant(check["schema"], _FIELDS), F.create_map()
            )
            name = F.concat_ws(
                ".", check["scope"], step.cast("string"), index.cast("string")
            )
            return (
                check.withField("text", text)
                .withField("rules", rules)
                .withField("name", name)
            )

        def needs_validation(node: Column) -> Column:
            def invalidates_branch(found: Column) -> Column:
                return (
                    found["branches"].isNull()
                    & (found["scope"] != "")
                    & node["scope"].startswith(found["scope"])
                )

            return ~is_exempt(node["text"]) & (
                (node["scope"] == "") | ~F.exists(state["found"], invalidates_branch)
            )

        def visit_nodes(nodes: Column) -> Column:
            findings = F.flatten(
                F.transform(nodes, lambda node: _validate_node(node, schema))
            )
            pending = F.flatten(
                F.transform(nodes, lambda node: _build_child_checks(node, schema))
            )
            return F.struct(
                _filter_checks_with_schema(pending), F.concat(state["found"], findings)
            ).cast(_STATE_TYPE)

        nodes = F.filter(F.transform(state["pending"], build_node), needs_validation)
        return F.when(F.size(state["pending"]) == 0, state).otherwise(
            let(nodes, visit_nodes)
        )

    # Each step descends one level into the value or follows one keyword, and no keyword is followed twice per level.
    max_depth = (
        F.least(
            F.regexp_count(F.to_json(value), F.lit(r"[\[{]")), F.lit(_MAX_NESTING_DEPTH)
        )
        + 1
    )
    num_applicators = F.regexp_count(
        F.to_json(schema), F.lit(rf'"(?:\$ref|allOf|{"|".join(_BRANCHING_KEYWORDS)})":')
    )
    steps = F.sequence(F.lit(1), max_depth * (2 * num_applicators + 1))
    initial_state = F.struct(
        F.array(F.struct(F.lit(""), F.lit("$"), value, schema, F.array())), F.array()
    ).cast(_STATE_TYPE)
    failures = F.aggregate(
        F.reverse(F.aggregate(steps, initial_state, advance)["found"]),
        F.array().cast(_FINDINGS_TYPE),
        _accumulate_finding,
    )
    violations = F.filter(failures, lambda found: found["scope"] == "")
    messages = F.transform(
        violations, lambda found: F.concat_ws(":", found["keyword"], found["path"])
    )
    return F.when(value.isNull() | schema.isNull(), F.array()).otherwise(
        F.sort_array(F.array_distinct(messages))
    )


def _validate_node(node: Column, root_schema: Column) -> Column:
    def build_finding(
        keyword: Column, path: Column = node["path"], branches: Column | None = None
    ) -> Column:
        # Use the root scope for unsupported keywords so they are reported even from inside a branch.
        scope = F.when(keyword == "unsupported_keyword", "").otherwise(node["scope"])
        return F.array(F.struct(scope, keyword, path, F.lit(branches))).cast(
            _FINDINGS_TYPE
        )

    def validate_rule(keyword: Column, rule: Column) -> Column:
        def report_missing_field(name: Column) -> Column:
            return build_finding(keyword, F.concat_ws(".", node["path"], name))

        def get_branch_scope(_: Column, branch_index: Column) -> Column:
            return _build_branch_scope(node, keyword, branch_index)

        def report_if_invalid(is_valid: Column) -> Column:
            return F.when(is_valid, F.array()).when(~is_valid, build_finding(keyword))

        required = _try_cast_variant(rule, "array<string>")
        present = F.map_keys(_try_cast_variant(node["value"], _FIELDS))
        branches = F.transform(
            _get_branch_schemas(node, keyword, rule), get_branch_scope
        )
        findings = (
            F.when(
                keyword == "required",
                F.flatten(
                    F.transform(
                        F.array_except(required, F.nvl(present, required)),
                        report_missing_field,
                    )
                ),
            )
            .when(
                keyword.isin(*_BRANCHING_KEYWORDS),
                F.when(branches.isNotNull(), build_finding(keyword, branches=branches)),
            )
            .otherwise(
                let(
                    _satisfies_rule(node, keyword, rule, root_schema), report_if_invalid
                )
            )
        )
        return F.coalesce(
            findings,
            build_finding(
                F.lit("unsupported_keyword"), F.concat_ws(":", keyword, node["path"])
            ),
        )

    rule_findings = F.flatten(
        F.zip_with(
            F.map_keys(node["rules"]), F.map_values(node["rules"]), validate_rule
        )
    )
    is_false_schema = (F.size(node["rules"]) == 0) & (
        F.to_json(node["schema"]) == "false"
    )
    return F.when(is_false_schema, build_finding(F.lit("forbidden"))).otherwise(
        rule_findings
    )


def _satisfies_rule(
    node: Column, keyword: Column, rule: Column, root_schema: Column
) -> Column:
    """Check whether the value satisfies the rule, ignoring subschemas. Return null if the rule cannot be evaluated."""
    value = node["value"]
    text = node["text"]
    limit = _try_cast_variant(rule, "double")
    rule_text = _try_cast_variant(rule, "string")
    inferred_type = _case_when(
        F.substring(text, 1, 1),
        {char: F.lit(json_type) for char, json_type in _TYPE_BY_FIRST_CHAR.items()},
    )
    # Spark serializes a number that overflows a double as a string.
    is_infinite = text.endswith('Infinity"') & (F.schema_of_variant(value) == "DOUBLE")
    number = _try_cast_variant(value, "double")
    items = _try_cast_variant(value, _ITEMS)
    length = F.length(_try_cast_variant(value, "string"))
    num_fields = F.size(_try_cast_variant(value, _FIELDS))
    quotient = F.try_divide(number, limit)
    distinct_items = F.array_distinct(F.transform(items, lambda item: F.to_json(item)))
    is_valid_regex = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), rule_text
    ).isNotNull()

    def evaluate_for_type(json_type: Column) -> Column:
        matching_types = F.array(
            json_type,
            F.when(
                (json_type == "number") & (number == F.rint(number)), "integer"
            ).otherwise(json_type),
        )
        predicates = {
            "type": F.arrays_overlap(
                matching_types,
                F.coalesce(
                    _try_cast_variant(rule, "array<string>"), F.array(rule_text)
                ),
            ),
            "enum": F.exists(
                _try_cast_variant(rule, _ITEMS),
                lambda option: F.to_json(option) == text,
            ),
            "const": F.to_json(rule) == text,
            "$ref": F.when(_resolve_ref(node, rule, root_schema).isNotNull(), True),
            "allOf": F.when(_try_cast_variant(rule, _ITEMS).isNotNull(), True),
            "items": F.when(_try_cast_variant(rule, _ITEMS).isNull(), True),
            "minimum": (json_type != "number") | (number >= limit),
            "maximum": (json_type != "number") | (number <= limit),
            "exclusiveMinimum": F.when(
                F.schema_of_variant(rule) != "BOOLEAN",
                (json_type != "number") | (number > limit),
            ),
            "exclusiveMaximum": F.when(
                F.schema_of_variant(rule) != "BOOLEAN",
                (json_type != "number") | (number < limit),
            ),
            "multipleOf": (json_type != "number")
            | (F.abs(quotient - F.rint(quotient)) <= 1e-15 * F.abs(quotient)),
            "minLength": (json_type != "string") | (length >= limit),
            "maxLength": (json_type != "string") | (length <= limit),
            "pattern": (json_type != "string")
            | F.when(
                is_valid_regex,
                F.regexp_like(_try_cast_variant(value, "string"), rule_text),
            ),
            "minItems": (json_type != "array") | (F.size(items) >= limit),
            "maxItems": (json_type != "array") | (F.size(items) <= limit),
            "uniqueItems": (json_type != "array")
            | (rule_text == "false")
            | (F.size(distinct_items) == F.size(items)),
            "minProperties": (json_type != "object") | (num_fields >= limit),
            "maxProperties": (json_type != "object") | (num_fields <= limit),
        }
        return _case_when(keyword, predicates)

    json_type = F.coalesce(F.when(~is_infinite, inferred_type), F.lit("number"))
    is_noop = keyword.isin(
        *ANNOTATIONS, "properties", "additionalProperties", "prefixItems"
    ) | keyword.startswith("x-")
    return is_noop | let(json_type, evaluate_for_type)


def _build_child_checks(node: Column, root_schema: Column) -> Column:
    """Build checks for the value's fields and items, and for each subschema that applies to the value itself."""
    scope, path, value, rules, refs = (
        node[name] for name in ("scope", "path", "value", "rules", "refs")
    )

    def build_object_checks(properties: Column) -> Column:
        def build_field_check(entry: Column) -> Column:
            schema = F.coalesce(
                F.try_element_at(properties, entry["key"]),
                _get_rule(node, "additionalProperties"),
            )
            return F.struct(
                scope,
                F.concat_ws(".", path, entry["key"]),
                entry["value"],
                schema,
                F.array(),
            )

        return F.transform(
            F.map_entries(_try_cast_variant(value, _FIELDS)), build_field_check
        ).cast(_CHECKS_TYPE)

    def build_item_check(element: Column, index: Column) -> Column:
        schema = F.coalesce(
            F.get(_try_cast_variant(_get_rule(node, "prefixItems"), _ITEMS), index),
            _get_rule(node, "items"),
        )
        return F.struct(
            scope,
            F.concat(path, F.lit("["), index, F.lit("]")),
            element,
            schema,
            F.array(),
        )

    def build_subschema_checks(keyword: Column, rule: Column) -> Column:
        def build_branch_check(schema: Column, branch_index: Column) -> Column:
            branch_scope = F.when(keyword == "allOf", scope).otherwise(
                _build_branch_scope(node, keyword, branch_index)
            )
            return F.struct(branch_scope, path, value, schema, refs)

        ref_check = F.struct(
            scope,
            path,
            value,
            _resolve_ref(node, rule, root_schema),
            F.array_append(refs, _try_cast_variant(rule, "string")),
        )
        checks = F.when(keyword == "$ref", F.array(ref_check).cast(_CHECKS_TYPE)).when(
            keyword.isin("allOf", *_BRANCHING_KEYWORDS),
            F.transform(
                _get_branch_schemas(node, keyword, rule), build_branch_check
            ).cast(_CHECKS_TYPE),
        )
        return F.coalesce(checks, F.array())

    nested_checks = (
        F.when(
            node["text"].startswith("{"),
            let(
                _try_cast_variant(_get_rule(node, "properties"), _FIELDS),
                build_object_checks,
            ),
        )
        .when(
            node["text"].startswith("["),
            F.transform(_try_cast_variant(value, _ITEMS), build_item_check).cast(
                _CHECKS_TYPE
            ),
        )
        .otherwise(F.array())
    )
    return F.concat(
        nested_checks,
        F.flatten(
            F.zip_with(F.map_keys(rules), F.map_values(rules), build_subschema_checks)
        ),
    )


def _accumulate_finding(standing: Column, found: Column) -> Column:
    """Append ``found`` to the failures in ``standing``, unless it is a branching keyword that is satisfied."""

    def combine_branch_results(branch_results: Column) -> Column:
        num_passed = F.size(F.array_remove(branch_results, False))
        conditional_result = F.when(
            F.get(branch_results, 0), F.get(branch_results, 1)
        ).otherwise(F.get(branch_results, 2))
        return _case_when(
            found["keyword"],
            {
                "anyOf": num_passed > 0,
                "oneOf": num_passed == 1,
                "not": num_passed == 0,
                "if": conditional_result,
            },
        )

    branch_results = F.transform(
        found["branches"], lambda scope: ~F.array_contains(standing["scope"], scope)
    )
    is_satisfied = found["branches"].isNotNull() & let(
        branch_results, combine_branch_results
    )
    return F.when(is_satisfied, standing).otherwise(F.concat(standing, F.array(found)))


def _get_branch_schemas(node: Column, keyword: Column, rule: Column) -> Column:
    schemas_by_keyword = {
        "not": F.array(rule),
        "if": F.array(rule, _get_rule(node, "then"), _get_rule(node, "else")),
    }
    return _case_when(keyword, schemas_by_keyword).otherwise(
        _try_cast_variant(rule, _ITEMS)
    )


def _resolve_ref(node: Column, rule: Column, root_schema: Column) -> Column:
    """Resolve a ``$ref`` to its schema. Return null if the target is missing or the reference cycles on this value."""

    def resolve_token(schema: Column, token: Column) -> Column:
        name = F.regexp_replace(F.regexp_replace(token, "~1", "/"), "~0", "~")
        array_item = F.get(_try_cast_variant(schema, _ITEMS), name.try_cast("int"))
        return F.coalesce(
            F.try_element_at(_try_cast_variant(schema, _FIELDS), name), array_item
        )

    pointer = _try_cast_variant(rule, "string")
    target_schema = F.aggregate(
        F.regexp_extract_all(pointer, F.lit("/([^/]*)"), 1), root_schema, resolve_token
    )
    return F.when(
        pointer.rlike("^#(/|$)") & ~F.array_contains(node["refs"], pointer),
        target_schema,
    )


def _filter_checks_with_schema(checks: Column) -> Column:
    return F.filter(checks, lambda check: check["schema"].isNotNull())


def _build_branch_scope(node: Column, keyword: Column, branch_index: Column) -> Column:
    return F.concat(node["name"], keyword, branch_index, F.lit("/"))


def _get_rule(node: Column, keyword: str) -> Column:
    return F.try_element_at(node["rules"], F.lit(keyword))


def _case_when(key: Column, cases: Mapping[str, Column]) -> Column:
    return reduce(lambda acc, name: acc.when(key == name, cases[name]), cases, F)


def _try_cast_variant(value: Column, data_type: str) -> Column:
    return F.try_variant_get(value, "$", data_type)
