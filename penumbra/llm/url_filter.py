"""Allow or block URLs using host and path rules, for rule lists of any size.

Instead of testing every rule, each URL generates a few candidate lookup keys: a host suffix
followed by a path prefix. These keys are equi-joined to the rules on the first four bytes of their
SHA-256 digest. Matches are verified against the full digest, and the longest matching rule applies.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from penumbra.llm.tables import (
    salted_join_groups,
    materialize_with_row_ids,
    work_tables,
)
from penumbra.llm.texts import text_or_empty
from penumbra.runtime.frames import collect_bounded
from penumbra.runtime.joins import MAX_BROADCAST_BYTES, lookup_join
from penumbra.runtime.storage import stored

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    prefix_bytes: int = 4,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ID, ``host``, ``path``, best matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased,
    and the path from there to the next ``?`` or ``#``. Both are empty for a URL that is null or
    has no ``://``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Args:
        rules: Rows of ``RULE_SCHEMA``. A rule matches its host and all subdomains if the URL's
            path starts with the rule's path. A null rule path matches any path. Ties between rules
            of equal length are broken by preferring block over allow, then the longer host. Rules
            that have no host or can never match are ignored. A verdict other than allow or block
            raises an error.
        prefix_bytes: The join key length in bytes. Affects performance, but not the result.
    """
    url = text_or_empty(url_col)
    host, path = (regexp_extract(url, HOST_AND_PATH, group) for group in (1, 2))
    address = struct(_lower_ascii(host).alias("host"), path.alias("path"))
    rows = materialize_with_row_ids(
        pages.select(col(id_col).alias("id"), address.alias("address"))
    )

    with work_tables(pages.sparkSession) as materialize:
        rule_index = materialize(_index_rules(rules, prefix_bytes))
        addresses = materialize(rows.groupBy("address").count())
        lookup_keys = _generate_lookup_keys(addresses, rule_index).withColumn(
            "prefix", _prefix(prefix_bytes)
        )
        candidates = lookup_join(
            lookup_keys,
            rule_index.withColumnRenamed("digest", "rule_digest"),
            "prefix",
            spread_by="address",
            max_broadcast_bytes=max_broadcast_bytes,
        )
        precedence = struct(length("rule"), "verdict", length("host"), "rule")
        matches = candidates.filter(col("digest") == col("rule_digest"))
        best_matches = matches.groupBy("address").agg(F.max(precedence).alias("winner"))
        verdicts = stored(addresses.join(best_matches, "address", "left"))

    return salted_join_groups(
        rows, verdicts, "address", size="count", spread_by="row"
    ).select(
        col("id").alias(id_col),
        "address.host",
        "address.path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _index_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        raise_error(lit(f"the verdict of a rule must be {ALLOW} or {BLOCK}"))
    )
    normalized = rules.filter(col("host") != "").select(
        verdict.alias("verdict"),
        _lower_ascii(col("host")).alias("host"),
        text_or_empty("path").alias("path"),
    )
    # These conditions keep the host/path boundary unambiguous after concatenation.
    is_valid = ~col("host").contains("/") & left("path", lit(1)).isin("", "/")
    valid_rules = (
        normalized.filter(is_valid)
        .distinct()
        .withColumn("rule", concat("host", "path"))
    )
    hashed_rules = valid_rules.withColumn("digest", _digest(col("rule")))
    return hashed_rules.withColumn("prefix", _prefix(prefix_bytes))


def _generate_lookup_keys(addresses: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Hash each combination of host suffix and path prefix that could match a rule.

    A suffix must have as many labels as some rule's host. A prefix must agree with some rule's
    path on length and trailing slash. This keeps the number of keys small even for very long URLs.
    """

    def count_labels(host: Column) -> Column:
        return size(split(host, r"\."))

    def signed_length(path: Column) -> Column:
        return when(path.endswith("/"), -length(path)).otherwise(length(path))

    def collect_rule_values(expr: Column) -> Column:
        values = collect_bounded(rule_index.select(expr).distinct(), "shapes of rules")
        return lit(sorted(value for (value,) in values)).cast("array<int>")

    host = col("address.host")
    path = col("address.path")
    depths = F.filter(
        collect_rule_values(count_labels(col("host"))),
        lambda depth: depth <= count_labels(host),
    )
    lengths = F.filter(
        collect_rule_values(signed_length(col("path"))),
        lambda n: signed_length(left(path, F.abs(n))) == n,
    )
    suffix = call_function("substring_index", host, lit("."), -col("depth"))
    lookup_key = concat(suffix, left(path, F.abs("cut")))
    exploded = addresses.withColumn("depth", explode(depths)).withColumn(
        "cut", explode(lengths)
    )
    return exploded.select("address", _digest(lookup_key).alias("digest"))


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _prefix(prefix_bytes: int) -> Column:
    return F.hex(substring("digest", 1, prefix_bytes))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
