"""Turning chat logs with tool use into ordered, validated, canonical JSON, with built-in functions only.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may make ``tool_calls``, a list of ``id``, ``name``
and ``arguments`` (JSON text), or answer the call named in ``tool_call_id``. An argument of the form
``{"$result": "<id>"}`` stands for the result of another call of the conversation, which therefore has to come first.

Linking and ordering work on ids alone, and the texts cross the network once. No step gathers a long conversation in
one task, so a conversation may have any length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.call_order import MAX_REFERENCES_PER_ROW, order_calls
from starcast.llm.canonical_json import STRING, canonicalize_json
from starcast.llm.json_schema import find_schema_violations
from starcast.plans.joins import lookup
from starcast.plans.ranking import number_within
from starcast.plans.scratch import materialize

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string>>"
MESSAGE = "message"
CALL = "call"
RESULT = "result"

_RESULT_REFERENCE_PATTERN = rf'\{{"\$result":({STRING})\}}'


def link_tool_calls(
    messages: DataFrame, tools: DataFrame, row_references: int = MAX_REFERENCES_PER_ROW
) -> DataFrame:
    """One row per message, call and result, in an order in which nothing precedes what it needs.

    ``tools`` has a ``name`` and ``parameters``, the JSON Schema of the arguments; of several for one name the
    greatest text counts. The result has ``conv_id``, ``position`` (from 0), ``turn``, ``kind``, ``call_id``, ``tool``,
    ``json`` (see ``canonical_json``), ``problems`` and ``row_count``. ``row_references`` changes only the plan.

    Entries keep the order of the log, except that a result follows its call at once and a call follows the results
    that it uses, unless these depend on it in turn. Null turns come last, and a hash of the content orders equal
    turns. Identical rows are one entry, counted in ``row_count``. Null is a conversation like any other, but as a
    call's id it links nothing. Texts stay whole and null stays null. Other columns are ignored, the two tool columns
    may be absent, and either table may be empty. Nothing is dropped; ``problems`` names what is wrong with an entry:

    - calls: ``missing_id``, ``duplicate_id``, ``missing_result``, ``unknown_reference``, ``cyclic_reference``,
      ``unknown_tool``, ``malformed_schema``, ``malformed_arguments``, and the breaches of the schema;
    - results: ``orphan_result``, ``duplicate_result``, and ``unparsed_json`` for a text in brackets or braces that is
      embedded as a string, because it is malformed or beyond the parser's limits.
    """
    entries = _explode_entries(messages)
    outline = materialize(_build_entry_metadata(entries, tools))
    links = materialize(_join_calls_to_results(outline))
    linked = lookup(
        outline.drop("needs"),
        materialize(_with_call_order(links, outline, row_references)),
        "link",
    )

    is_call = F.col("kind") == CALL
    is_result = F.col("kind") == RESULT
    owns_id = F.col("place").eqNullSafe(F.col("call_place"))
    has_call = F.col("call_place").isNotNull()
    link_problems = _matching_condition_names(
        missing_id=is_call & ~has_call,
        duplicate_id=is_call & has_call & ~owns_id,
        missing_result=owns_id & F.col("result_place").isNull(),
        unknown_reference=owns_id & F.col("is_dangling"),
        cyclic_reference=owns_id & F.col("is_cyclic"),
        orphan_result=is_result & ~has_call,
        duplicate_result=is_result & (F.col("place") != F.col("result_place")),
    )
    moves = owns_id | (is_result & has_call)
    leader = F.when(moves, F.col("call_place")).otherwise(F.col("place"))
    anchor = F.coalesce(F.when(moves, F.col("anchor")), leader).alias("anchor")
    depth = F.coalesce(F.when(moves, F.col("depth")), F.lit(0)).alias("depth")
    ordered = linked.select(
        "conversation",
        "place",
        "entry_hash",
        F.struct(
            anchor, depth, leader.alias("leader"), is_result.alias("answers"), "place"
        ).alias("order"),
        F.when(is_result, F.col("called_tool")).alias("called_tool"),
        F.concat(link_problems, "problems").alias("problems"),
        "row_count",
    )
    numbered = number_within(
        materialize(ordered), "conversation", ["order"], "position"
    ).drop("order")
    bodies = entries.groupBy("conversation", "place").agg(
        *[
            F.first(name).alias(name)
            for name in ("turn", "kind", "role", "call_id", "tool", "body")
        ]
    )
    placed = bodies.join(numbered, ["conversation", "place"]).withColumn(
        "tool", F.coalesce("tool", "called_tool")
    )
    body, content = F.col("body"), F.col("content")
    is_bracketed = (F.col("kind") != MESSAGE) & body.rlike(r"(?s)^\s*[\[{].*[\]}]\s*$")
    return placed.withColumn(
        "content", F.when(is_bracketed, canonicalize_json(body))
    ).select(
        "conversation.conv_id",
        (F.col("position") - 1).alias("position"),
        "turn",
        "kind",
        "call_id",
        "tool",
        _entry_to_json(content).alias("json"),
        F.concat(
            "problems",
            _matching_condition_names(
                unparsed_json=is_result & content.isNull() & is_bracketed
            ),
        ).alias("problems"),
        "row_count",
    )


def build_transcripts(linked: DataFrame, block_entries: int = 1000) -> DataFrame:
    """Conversations as JSON arrays of up to ``block_entries`` entries: ``conv_id``, ``block``, ``json``, ``clean``."""
    in_order = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    return linked.groupBy(
        "conv_id", F.floor(F.col("position") / block_entries).alias("block")
    ).agg(
        F.concat(F.lit("["), F.array_join(in_order, ","), F.lit("]")).alias("json"),
        F.bool_and(F.size("problems") == 0).alias("clean"),
    )


def _explode_entries(messages: DataFrame) -> DataFrame:
    """Each message followed by its calls. ``place`` is the place in the log; keys are structs, so null joins null."""
    optional = {"tool_calls": TOOL_CALLS_TYPE, "tool_call_id": "string"}
    messages = messages.withColumns(
        {
            name: F.lit(None).cast(kind)
            for name, kind in optional.items()
            if name not in messages.columns
        }
    )

    def entry(kind: Column, call_id: Column, tool: Column, body: Column) -> Column:
        return F.struct(
            kind.alias("kind"),
            call_id.alias("call_id"),
            tool.alias("tool"),
            body.alias("body"),
        )

    answers = F.col("tool_call_id")
    kind = F.when(answers.isNotNull() | (F.col("role") == "tool"), RESULT).otherwise(
        MESSAGE
    )
    own = F.array(entry(kind, answers, F.lit(None).cast("string"), F.col("text")))
    calls = F.transform(
        "tool_calls",
        lambda call: entry(F.lit(CALL), call["id"], call["name"], call["arguments"]),
    )
    logged = messages.select(
        "conv_id",
        "turn",
        "role",
        F.xxhash64(F.to_json(F.struct("role", "text", *optional))).alias("content"),
        F.concat(own, F.coalesce(calls, F.array())).alias("entries"),
    )
    each = logged.select(
        "conv_id",
        "turn",
        "role",
        "content",
        F.posexplode_outer("entries").alias("index", "entry"),
    )
    return each.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(F.isnull("turn").alias("undated"), "turn", "content", "index").alias(
            "place"
        ),
        _build_join_key(F.col("conv_id"), F.col("entry.call_id")).alias("link"),
        F.xxhash64("conv_id", "turn", "content", "index").alias("entry_hash"),
        "turn",
        "role",
        "entry.*",
    )


def _build_entry_metadata(entries: DataFrame, tools: DataFrame) -> DataFrame:
    """The distinct entries without their texts, with what is wrong with a call's arguments and the ids it ``needs``."""
    texts = tools.groupBy(F.col("name").alias("tool")).agg(
        F.coalesce(F.max("parameters"), F.lit("{}")).alias("text")
    )
    schemas = texts.select(
        "tool",
        F.lit(True).alias("is_known"),
        canonicalize_json(F.col("text")).alias("parameters"),
    )
    calls = lookup(entries.filter(F.col("kind") == CALL), materialize(schemas), "tool")
    parsed = calls.withColumns(
        {
            "arguments": F.try_parse_json(canonicalize_json(F.col("body"))),
            "schema": F.try_parse_json("parameters"),
        }
    )
    arguments = F.col("arguments")
    schema = F.col("schema")
    is_known = F.col("is_known").isNotNull()
    problems = F.concat(
        _matching_condition_names(
            unknown_tool=~is_known,
            malformed_schema=is_known & schema.isNull(),
            malformed_arguments=arguments.isNull(),
        ),
        find_schema_violations(
            arguments, schema, lambda text: text.rlike(f"^{_RESULT_REFERENCE_PATTERN}$")
        ),
    )
    quoted = F.regexp_extract_all(
        F.to_json(arguments), F.lit(_RESULT_REFERENCE_PATTERN), 1
    )
    needs = F.transform(quoted, lambda call_id: F.parse_json(call_id).cast("string"))
    keys = ["conversation", "place", "link", "entry_hash", "kind", "tool"]
    others = entries.filter(F.col("kind") != CALL).select(*keys, F.array(), F.array())
    outline = parsed.select(
        *keys, problems.alias("problems"), needs.alias("needs")
    ).union(others)
    return outline.groupBy(*outline.columns).agg(F.count("*").alias("row_count"))


def _join_calls_to_results(outline: DataFrame) -> DataFrame:
    """Per id the first call that has it, hash-joined to the first result that names it."""

    def first(kind: str, *values: Column) -> DataFrame:
        named = outline.filter(
            (F.col("kind") == kind) & F.col("link.call_id").isNotNull()
        )
        return named.groupBy("link").agg(F.min("place").alias(f"{kind}_place"), *values)

    calls = first(CALL, F.min_by("tool", "place").alias("called_tool"))
    return calls.join(first(RESULT).hint("shuffle_hash"), "link", "left")


def _with_call_order(
    links: DataFrame, outline: DataFrame, row_references: int
) -> DataFrame:
    """Add the columns of ``order_calls``, and ``is_dangling`` if a call needs an id that no call has."""
    wishes = outline.select(
        "conversation", "link", "place", "entry_hash", F.explode("needs").alias("id")
    )
    wishes = lookup(wishes, links, "link", "inner").filter("place = call_place")
    edge_hash = F.xxhash64("entry_hash", "id").alias("edge_hash")
    wanted = _build_join_key(F.col("link.conv_id"), F.col("id"))
    wishes = wishes.select("conversation", "place", edge_hash, wanted.alias("link"))
    references = materialize(
        lookup(wishes, links.selectExpr("link", "call_place AS needed"), "link").drop(
            "link"
        )
    )

    call = ["conversation", "place"]
    dangling = (
        references.filter("needed IS NULL")
        .select(*call, F.lit(True).alias("is_dangling"))
        .distinct()
    )
    irregular = order_calls(
        references.filter("needed IS NOT NULL"), row_references
    ).join(dangling, call, "full")
    placed = links.withColumns(
        {"conversation": F.struct("link.conv_id"), "place": F.col("call_place")}
    )
    return placed.join(irregular, call, "left").drop(*call)


def _entry_to_json(content: Column) -> Column:
    """Arguments and results that have a canonical ``content`` are embedded as that, and other texts as strings."""

    def serialize(*members: Column | str) -> Column:
        return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})

    body, kind = F.col("body"), F.col("kind")
    shared = "role", kind.alias("type")
    tool = F.col("call_id").alias("id"), F.col("tool").alias("name"), *shared

    def tool_entry(key: str) -> Column:
        embedded = F.concat(
            F.lit(f'{{"{key}":'),
            content,
            F.lit(","),
            F.substr(serialize(*tool), F.lit(2)),
        )
        return F.when(content.isNotNull(), embedded).otherwise(
            serialize(body.alias(key), *tool)
        )

    return (
        F.when(kind == CALL, tool_entry("arguments"))
        .when(kind == RESULT, tool_entry("content"))
        .otherwise(serialize(body.alias("content"), *shared))
    )


def _build_join_key(conv_id: Column, call_id: Column) -> Column:
    return F.struct(conv_id.alias("conv_id"), call_id.alias("call_id"))


def _matching_condition_names(**conditions: Column) -> Column:
    """The names of the conditions that hold."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
