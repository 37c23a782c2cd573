"""URL allowlists and blocklists, matched by hashed host-suffix and path-prefix expressions.

A rule has a ``host``, a ``path`` and a ``verdict`` (allow or block). It matches URLs on its host or any subdomain whose
path starts with the rule's path. Each URL is expanded into the lookup expressions that a rule could equal. These are
equi-joined to the rules on a prefix of their SHA-256 digests, and each match is then verified against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.expressions import ascii_lower, let, text_or_empty
from starcast.plans.joins import lookup
from starcast.plans.scratch import materialize

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages`` (``page_id``, ``url``).

    The longest matching rule takes precedence, with ties broken by the longer host, then block over allow. If no rule
    matches, as for a null URL or one without ``://``, ``rule`` is null and the default verdict applies. Rules with no
    host or an unknown verdict are ignored, and a null path matches every path. URLs may have any length, and duplicate
    rows are preserved. Other columns are ignored, and either table may be empty.
    """
    rule_index = materialize(_build_rule_index(rules, prefix_bytes))
    urls = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        _get_expansion_limits(rule_index),
    )
    expanded = urls.select(
        "page_id",
        "host",
        "path",
        F.posexplode_outer(_build_lookup_expressions()).alias("place", "expression"),
    )
    hashed = expanded.withColumn("digest", _hash_expression(F.col("expression"))).drop(
        "expression"
    )
    with_candidates = lookup(
        hashed.withColumn("prefix", F.substring("digest", 1, prefix_bytes)),
        rule_index,
        "prefix",
    )

    digest_matches = F.filter(
        "candidates", lambda candidate: candidate["digest"] == F.col("digest")
    )
    best_matches = with_candidates.groupBy("page_id", "host", "path").agg(
        F.max(F.array_max(digest_matches)).alias("best"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("row_count"),
    )
    return best_matches.withColumn(
        "row", F.explode(F.sequence(F.lit(1), "row_count"))
    ).select(
        "page_id",
        "host",
        "path",
        F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", F.lit(default_verdict)).alias("verdict"),
    )


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Group valid rules by digest ``prefix`` into ``candidates``, an array of structs that compare by precedence."""
    valid_rules = rules.select(
        ascii_lower("host").alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    valid_rules = valid_rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    digest = _hash_expression(_concat_host_path("host", "path"))
    precedence = [
        F.length(F.concat("host", "path")).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
    ]
    candidates = F.collect_set(
        F.struct(*precedence, "host", "path", digest.alias("digest"))
    ).alias("candidates")
    return (
        valid_rules.distinct()
        .groupBy(F.substring(digest, 1, prefix_bytes).alias("prefix"))
        .agg(candidates)
    )


def _get_expansion_limits(rule_index: DataFrame) -> Column:
    """Return the limits for URL expansion: the rules' maximum host label count and their distinct path lengths.

    The number of values is roughly bounded by the length of the longest rule. Most rule paths end in a slash, and
    their lengths apply only where the URL has a slash at the same position.
    """
    length = F.length("path")
    ends_with_slash = F.col("path").endswith("/")
    limits = F.struct(
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(1)).alias("labels"),
        F.collect_set(F.when(ends_with_slash, length)).alias("folder_lengths"),
        F.collect_set(F.when(~ends_with_slash, length)).alias("other_lengths"),
    )
    return rule_index.select(F.inline("candidates")).agg(limits).scalar().alias("reach")


def _build_lookup_expressions() -> Column:
    host, path = F.col("host"), F.col("path")
    label_counts = F.sequence(
        F.lit(1), F.least(F.size(F.split(host, r"\.")), "reach.labels")
    )
    prefix_lengths = F.array_union(
        F.filter(
            "reach.folder_lengths", lambda length: F.substring(path, length, 1) == "/"
        ),
        F.filter("reach.other_lengths", lambda length: length <= F.length(path)),
    )

    def combine_with_host_suffixes(prefixes: Column) -> Column:
        suffixes = F.transform(
            label_counts,
            lambda count: F.call_function("substring_index", host, F.lit("."), -count),
        )
        return F.flatten(
            F.transform(
                suffixes,
                lambda suffix: F.transform(
                    prefixes, lambda prefix: _concat_host_path(suffix, prefix)
                ),
            )
        )

    return let(
        F.transform(prefix_lengths, lambda length: F.left(path, length)),
        combine_with_host_suffixes,
    )


def _concat_host_path(host: Column | str, path: Column | str) -> Column:
    """Concatenate host and path with ``#``, which cannot occur in a URL's host or path, so the result is unambiguous."""
    return F.concat(host, F.lit("#"), path)


def _hash_expression(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))
