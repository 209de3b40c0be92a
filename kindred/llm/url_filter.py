"""Allowing and blocking pages by lists of hosts and paths, with built-in functions only.

A URL is expanded into the expressions that a rule for it could spell: a suffix of its host followed by
a prefix of its path. These meet the rules in an equi-join on the first bytes of their SHA-256. Only
the hits are confirmed by the whole digest, so the cost per URL does not depend on the number of rules.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    raise_error,
    regexp_extract,
    translate,
    when,
)

from kindred.llm.rows import pack_rows, unpack_rows
from kindred.plans.scratch import measured
from kindred.plans.skew import HotKeys, salted_join

VERDICTS = ("allow", "block")
# Bounds the lists of rule depths and lengths, which become part of the plan.
MAX_RULE_CHARS = 2048
# Rules up to this size, counting the overhead of each, are broadcast. More are joined in a salted shuffle.
MAX_BROADCAST_BYTES = 32 << 20
RULE_OVERHEAD_BYTES = 200

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    *,
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the ``rule`` that decides it or null, and the ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased, and the
    path from there to ``?``, ``#`` or the end. Both are empty for a null URL or one without ``://``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains
    when the URL's path starts with its own; a null path fits any. The longest rule wins, then the one
    with the longer host, then a block. Without a rule the verdict is ``default``. Rules that lack a host
    or a verdict are ignored, and any verdict but allow or block is an error. Every page keeps its row,
    repeated ones too. URLs of any length are judged whole, an empty table stays empty, and a column with
    the name of a result is replaced.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"default must be one of {VERDICTS} and prefix_bytes between 1 and 7"
        )
    host, path = (
        regexp_extract(coalesce(url_col, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = pack_rows(pages, host=_lower_ascii(host), path=path)
    place = ["host", "path"]
    decided = _match_rules(
        urls.select(*place), measured(_validate_rules(rules)), prefix_bytes
    )
    judged = salted_join(urls, decided, place, HotKeys.find(urls, place), "left")
    return unpack_rows(
        judged.withColumn("verdict", coalesce("verdict", lit(default))),
        *place,
        "rule",
        "verdict",
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    """The distinct rules that could fit a URL."""
    sound = col("verdict").isin(*VERDICTS) & (
        length(concat("host", "path")) <= MAX_RULE_CHARS
    )
    complaint = lit(
        f"a rule needs one of the verdicts {VERDICTS} and at most {MAX_RULE_CHARS} characters"
    )
    return (
        rules.select(
            _lower_ascii(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
            "verdict",
        )
        .filter(
            "verdict IS NOT NULL AND host != '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
        )
        .withColumn(
            "verdict", when(sound, col("verdict")).otherwise(raise_error(complaint))
        )
        .distinct()
    )


def _match_rules(urls: DataFrame, rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """The winning ``rule`` and its ``verdict`` for each distinct host and path that any rule fits."""

    def hash_prefix(expression: str) -> str:
        return f"bigint(conv(left(sha2({expression}, 256), {2 * prefix_bytes}), 16, 10)) AS hash_prefix"

    depths, folder_lengths, other_lengths, size = rules.selectExpr(
        "collect_set(size(split(host, '[.]')))",
        "collect_set(length(path)) FILTER (WHERE endswith(path, '/'))",
        "collect_set(length(path)) FILTER (WHERE NOT endswith(path, '/'))",
        f"coalesce(sum(octet_length(host || path) + {RULE_OVERHEAD_BYTES}), 0)",
    ).first()
    # The fields of an entry are in the order of precedence; "block" sorts after "allow".
    entry = """struct(length(host || path) AS length, length(host) AS host_length, verdict,
        host || path AS rule, unhex(sha2(host || path, 256)) AS digest)"""
    index = rules.groupBy(expr(hash_prefix("host || path"))).agg(
        expr(f"collect_list({entry}) AS entries")
    )

    probes = _build_lookup_keys(urls, depths, folder_lengths, other_lengths).selectExpr(
        "*", hash_prefix("expression")
    )
    if size <= MAX_BROADCAST_BYTES:
        hits = probes.join(broadcast(index), "hash_prefix")
    else:
        hits = salted_join(
            probes, index, ["hash_prefix"], HotKeys.find(probes, ["hash_prefix"])
        )
    return (
        hits.selectExpr(
            "host",
            "path",
            "unhex(sha2(expression, 256)) AS digest",
            "explode(entries) AS entry",
        )
        .filter("entry.digest = digest")
        .groupBy("host", "path")
        .agg(F.max(col("entry").dropFields("digest")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def _build_lookup_keys(
    urls: DataFrame,
    depths: list[int],
    folder_lengths: list[int],
    other_lengths: list[int],
) -> DataFrame:
    """Combine host suffixes with path prefixes, but only at depths and lengths that some rule has."""

    def numbers(values: list[int]) -> str:
        return f"CAST(array({', '.join(map(str, sorted(values)))}) AS ARRAY<INT>)"

    suffixes = f"array_distinct(transform({numbers(depths)}, depth -> substring_index(host, '.', -depth)))"
    lengths = f"""array_union(
        filter({numbers(folder_lengths)}, n -> substring(path, n, 1) = '/'),
        filter({numbers(other_lengths)}, n -> n <= length(path)))"""
    return (
        urls.selectExpr(
            "host", "path", f"{lengths} AS lengths", f"explode({suffixes}) AS suffix"
        )
        .selectExpr("host", "path", "suffix", "explode(lengths) AS n")
        .selectExpr("host", "path", "suffix || left(path, n) AS expression")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
