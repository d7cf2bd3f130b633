"""Allow or block URLs by host and path-prefix rules, using only DataFrame functions.

Each URL is exploded into the host suffixes and path prefixes that a rule could match. These lookup keys are equi-joined
to the rules on a prefix of their SHA-256 digests; the full digest confirms a match, and the longest matching rule takes
precedence. The cost per URL depends on the number of distinct rule lengths, not on the number of rules.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from tallydock.operators.joins import join_group_totals
from tallydock.sinks.scratch import materialize

VERDICTS = ("allow", "block")
MAX_BROADCAST_BYTES = 32 << 20

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_BYTES_PER_RULE = 128


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    prefix_bytes: int = 4,
    id_column: str = "page_id",
) -> DataFrame:
    """Return the id, `host`, `path`, best matching `rule` (or null) and `verdict` of each page.

    `rules` has `verdict`, `host` and `path`. A rule matches URLs on its host or any subdomain whose path starts with
    the rule's path. The longest rule takes precedence, and ties go to a block rule. Rules without a host or verdict are
    ignored, and a null path matches every path. `default` applies when no rule matches.

    The host follows the first `://` and is ASCII-lowercased; the path ends before `?` or `#`. Both are empty if the URL
    is null or has no `://`. Every row is classified and returned, including duplicates and rows with a null id. URLs
    may have any length, other columns are ignored, and empty input returns no rows.
    """
    if default not in VERDICTS:
        raise ValueError(f"a verdict is one of {VERDICTS}")
    rule_index = materialize(_build_rule_index(rules))
    rule_stats = rule_index.agg(
        collect_set("n_labels").alias("label_counts"),
        collect_set("path_length").alias("path_lengths"),
        F.sum(octet_length("rule") + _BYTES_PER_RULE).alias("n_bytes"),
        count_if(~col("verdict").isin(*VERDICTS)).alias("n_invalid"),
    ).first()
    if rule_stats.n_invalid:
        raise ValueError(f"a verdict is one of {VERDICTS}")
    if (rule_stats.n_bytes or 0) <= MAX_BROADCAST_BYTES:
        rule_index = broadcast(rule_index)

    url = coalesce(col("url").cast("string"), lit(""))
    parsed = pages.select(
        col(id_column).alias("id"),
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    suffixes = transform(
        lit(rule_stats.label_counts or [0]), lambda n: _last_labels(col("host"), n)
    )
    prefixes = transform(lit(rule_stats.path_lengths or [0]), lambda n: left("path", n))
    lookup_keys = (
        parsed.withColumn("suffix", explode(array_distinct(suffixes)))
        .withColumn("prefix", explode(array_distinct(prefixes)))
        .select("host", "path", _digest(col("suffix"), col("prefix")).alias("digest"))
    )
    join_condition = substring("digest", 1, prefix_bytes) == substring(
        "rule_digest", 1, prefix_bytes
    )
    is_match = col("digest") == col("rule_digest")
    precedence = struct(length("rule"), col("verdict") == "block", "rule", "verdict")
    candidates = lookup_keys.join(rule_index, join_condition)
    best_matches = candidates.groupBy("host", "path").agg(
        F.max(when(is_match, precedence)).alias("winner")
    )
    return (
        join_group_totals(parsed, best_matches, ["host", "path"], "left")
        .select(
            "id",
            "host",
            "path",
            "winner.rule",
            coalesce("winner.verdict", lit(default)).alias("verdict"),
        )
        .withColumnRenamed("id", id_column)
    )


def _build_rule_index(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    valid_rules = rules.filter((host != "") & col("verdict").isNotNull())
    return valid_rules.select(
        "verdict",
        concat(host, path).alias("rule"),
        _digest(host, path).alias("rule_digest"),
        size(split(host, r"\.")).alias("n_labels"),
        length(path).alias("path_length"),
    ).distinct()


def _digest(host: Column, path: Column) -> Column:
    """Hash the host and path with SHA-256. `?` is a safe separator because it never appears in a host."""
    return unhex(sha2(concat_ws("?", host, path), 256))


def _last_labels(host: Column, n: Column) -> Column:
    return call_function("substring_index", host, lit("."), -n)


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
