"""URL allowlists and blocklists, matched by hashed host-suffix and path-prefix expressions.

Each URL is expanded into every expression that a rule could equal, so matching is an equi-join
regardless of list size. A semi-join on the first four bytes of each expression's SHA-256 acts as a
prefilter, and the few remaining candidates are verified against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    greatest,
    left,
    length,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    substring,
    try_url_decode,
    unhex,
    when,
)

from lodesift.llm.corpus import ascii_lower, materialize_with_metrics
from lodesift.scale.joins import skew_join

RULE_SCHEMA = "verdict string, host string, path string"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def _url_digest(host: Column | str, path: Column | str) -> Column:
    return unhex(sha2(concat_ws("?", host, path), 256))


def _split_host_labels(host: Column | str) -> Column:
    return split(host, r"\.")


def _remove_dot_segments(path: Column) -> Column:
    """Normalize a path by dropping each ``.``, and each ``..`` along with the segment before it."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_case = when(
            segment == "..", F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        )
        return parent_case.when(segment == ".", acc).otherwise(
            array_append(acc, segment)
        )

    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    resolved = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(path.contains("/."), resolved).otherwise(path)


def _canonicalize_url() -> Column:
    """Return ``host`` and ``path`` as a browser would request them, undoing common obfuscation."""
    host = regexp_replace("host", r"(?s)^.*@|\.?(:\d*)?\z", "")
    unescaped = try_url_decode(replace("path", lit("+"), lit("%2B")))
    resolved = _remove_dot_segments(coalesce(unescaped, "path"))
    path = regexp_replace(concat(lit("/"), resolved), "/+", "/")
    return struct(host.alias("host"), path.alias("path"))


def _expand_url_expressions(
    urls: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """Return a ``digest`` per host suffix of ``depths`` labels and path prefix of ``lengths``.

    Each URL is expanded in its raw form (``is_written``) and, if different, in its canonical form.
    """

    def explode_up_to(sizes: list[int], max_size: Column) -> Column:
        return explode(
            F.filter(lit(sorted(sizes)).cast("array<int>"), lambda n: n <= max_size)
        )

    raw_url = struct("host", "path")
    depth = col("depth")
    labels = _split_host_labels("form.host")
    suffix = array_join(F.slice(labels, -depth, depth), ".")
    digest = _url_digest(suffix, left("form.path", "length")).alias("digest")
    return (
        urls.withColumn(
            "form", explode(array_distinct(array(raw_url, _canonicalize_url())))
        )
        .withColumn("depth", explode_up_to(depths, size(labels)))
        .withColumn("length", explode_up_to(lengths, length("form.path")))
        .select("host", "path", (col("form") == raw_url).alias("is_written"), digest)
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matching ``rule`` and ``verdict``.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains when its path is a
    prefix of the URL's. The longest rule wins, then the longer host, then block over allow. If none
    matches, ``rule`` is null and the canonical URL is tried instead: user info, port and empty
    segments removed, escapes decoded, and ``.`` and ``..`` resolved. A rule matching that form is
    returned as ``evaded_rule`` and sets the verdict. Otherwise the verdict is ``default``.

    The host is everything between the first ``://`` and the next ``/``, ``?`` or ``#``,
    ASCII-lowercased. A ``url`` that is null or lacks ``://`` has an empty host and path. Every row
    of ``pages`` produces one output row, including duplicates. Rules without a host or verdict are
    ignored, and a rule without a path covers the whole host. Very long URLs are not truncated, and
    are expanded only to the host depths and path lengths that occur in the rules.
    """
    host = ascii_lower("host")
    path = coalesce("path", lit(""))
    digest_prefix = substring("digest", 1, prefix_bytes)
    hashed_rules, rule_sizes = materialize_with_metrics(
        rules.filter((col("host") != "") & col("verdict").isNotNull()).select(
            concat(host, path).alias("rule"),
            "verdict",
            size(_split_host_labels(host)).alias("depth"),
            length(path).alias("length"),
            _url_digest(host, path).alias("digest"),
        ),
        depths=collect_set("depth"),
        lengths=collect_set("length"),
    )
    urls = pages.select(
        "page_id",
        coalesce(ascii_lower(regexp_extract("url", _URL_PATTERN, 1)), lit("")).alias(
            "host"
        ),
        coalesce(regexp_extract("url", _URL_PATTERN, 2), lit("")).alias("path"),
    )
    expressions = _expand_url_expressions(
        urls.select("host", "path").distinct(), **rule_sizes
    )
    rule_prefixes = hashed_rules.select(digest_prefix.alias("short")).distinct()
    candidates = skew_join(
        expressions.withColumn("short", digest_prefix), rule_prefixes, "short", "semi"
    )
    precedence = struct(
        "is_written", length("rule"), "depth", col("verdict") == "block"
    )
    best_matches = (
        skew_join(candidates, hashed_rules, "digest")
        .groupBy("host", "path")
        .agg(
            max_by(struct("is_written", "rule", "verdict"), precedence).alias("winner")
        )
    )
    return skew_join(urls, best_matches, ["host", "path"], "left").select(
        *urls.columns,
        when(col("winner.is_written"), col("winner.rule")).alias("rule"),
        coalesce("winner.verdict", lit(default)).alias("verdict"),
        when(~col("winner.is_written"), col("winner.rule")).alias("evaded_rule"),
    )
