"""Allow or block URLs using explicit rules and the labels of pages with similar paths.

Each host's paths form a prefix tree. Numbers and ids in a segment are replaced with placeholders.
Sibling branches are then merged top-down into a wildcard if they have low support or their bad-page
rates do not differ significantly. This reduces each path to a template, such as ``/tag/*/{n}``,
which is blocked if nearly all its labelled pages are bad. Only the DataFrame API is used.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cheatsift.llm.corpus import word_count
from cheatsift.operators.skew import join_lookup
from cheatsift.runtime import materialize, materialize_as_parquet, union_all

RULES_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Patterns for hexadecimal ids (including UUIDs) and numbers.
_ID = r"[0-9a-fA-F][0-9a-fA-F-]{15,}"
_NUMBER = r"[0-9]+"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")
_PATHS_PER_TASK = 10**6


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    is_bad: Column,
    min_purity: float = 0.8,
    prior_weight: float = 4.0,
) -> DataFrame:
    """Assign an allow or block verdict to each page's URL.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for
    each input row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path continues up to ``?`` or ``#``. Both are empty if ``url`` is null or has no ``://``.

    ``rules`` has columns ``verdict`` (``allow`` or ``block``), ``host`` and ``path``. A rule
    matches by path prefix on its host and all subdomains. The longest match wins, with ties going
    to the longer host, then to ``block``. Rules containing nulls are ignored.

    Unmatched URLs are blocked if their template has labels and a ``purity`` of at least
    ``min_purity``. Purity is the template's bad-page rate, smoothed towards the global rate with
    ``prior_weight`` pseudo-counts. A page's label is its rule's verdict, falling back to the
    boolean ``is_bad``, which is null for unlabelled pages.

    URLs are never truncated. Duplicate rows are each counted and returned, and ids may be null.
    Other columns are used only to evaluate ``is_bad``, and empty input produces empty output.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    urls = pages.select(
        "page_id",
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        is_bad.alias("bad"),
    )
    urls = _with_rule(materialize(urls), rules).withColumns(
        {
            "shape": _path_shape(F.col("path")),
            "bad": F.coalesce(F.col("verdict") == "block", "bad"),
        }
    )
    templates = _with_purity(infer_path_templates(urls), prior_weight)
    is_blocked = (F.col("n_labelled") > 0) & (F.col("purity") >= min_purity)
    verdict = F.coalesce("verdict", F.when(is_blocked, "block").otherwise("allow"))
    return join_lookup(urls, templates, ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "template",
        "purity",
    )


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``filter_urls`` from a few (verdict, host, path) tuples."""
    rule_array = F.lit([list(rule) for rule in rules]).cast("array<array<string>>")
    rules_df = spark.range(1, numPartitions=1).select(
        F.explode(rule_array).alias("rule")
    )
    return rules_df.selectExpr(
        "rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path"
    )


def infer_path_templates(
    urls: DataFrame, min_support: int = 5, max_z: float = 3.0
) -> DataFrame:
    """Infer a ``template`` and compute counts for each ``host`` and ``shape``.

    ``urls`` needs columns ``host``, ``path`` and ``bad``. A shape is a path with ids and numbers
    replaced by placeholders. A branch can be merged if it has fewer than ``min_support`` URLs, or
    if it has labels and its bad-page rate is within ``max_z`` standard errors of its siblings'.
    Paths are traversed to full depth, with one pass per branch point rather than per segment.
    """
    counts = F.count("*"), F.count("bad"), F.count_if("bad")
    shapes = urls.groupBy("host", _path_shape(F.col("path")).alias("shape"))
    shapes = materialize(
        shapes.agg(*(n.alias(name) for n, name in zip(counts, _COUNT_COLUMNS)))
    )
    shapes = shapes.withColumn("rest", F.array_remove(F.split("shape", "/"), ""))
    is_complete = F.size("rest") == 0
    shapes = shapes.withColumn("template", F.when(is_complete, "/").otherwise(""))

    completed = [shapes.where(is_complete)]
    while n_pending := shapes.where(~is_complete).count():
        n_partitions = n_pending // _PATHS_PER_TASK + 1
        forks = _advance_to_next_fork(
            shapes.where(~is_complete).coalesce(n_partitions), n_partitions
        )
        wildcards = _find_branches_to_merge(forks, min_support, max_z, n_partitions)
        forks = join_lookup(forks, wildcards, ["host", "template", "segment"], "left")
        next_template = F.concat_ws("/", "template", F.coalesce("wildcard", "segment"))
        # A checkpoint would propagate Spark's size estimate, whose digit count multiplies each pass.
        shapes = materialize_as_parquet(
            forks.withColumn("template", next_template).select(shapes.columns),
            "url-templates",
        )
        completed.append(shapes.where(is_complete))
    return union_all(completed).select("host", "shape", "template", *_COUNT_COLUMNS)


def is_junk_page(
    html: Column | str, min_words: int = 20, max_symbol_ratio: float = 0.1
) -> Column:
    """Weakly label pages with few visible words or a high symbol-to-word ratio. Null for null HTML."""
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w+;"
    visible_text = F.array(F.regexp_replace(html, markup_pattern, " "))

    def is_junk(text: Column) -> Column:
        n_symbols = F.regexp_count(text, F.lit("[#*$%|]"))
        required_words = F.greatest(F.lit(min_words), n_symbols / max_symbol_ratio)
        return F.when(text.isNotNull(), word_count(text) < required_words)

    # Transform a single-element array so the markup is stripped once rather than once per count.
    return F.transform(visible_text, is_junk)[0]


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _path_shape(path: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(path, _ID, "{id}"), _NUMBER, "{n}")


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _with_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best-matching ``rule`` and its ``verdict`` to each URL.

    URLs are deduplicated for matching on the longest host suffix (``site``) and path prefix
    (``stem``) that any rule can use. Stems are truncated to each rule prefix length for their
    domains and equi-joined, so this scales to any number of rules per host.
    """
    domain = _ascii_lower(F.col("host"))
    rule_name = F.concat(domain, "path")
    rule = F.max(
        F.struct(
            F.length(rule_name), F.length(domain), "verdict", rule_name.alias("rule")
        )
    )
    rules = (
        rules.select("verdict", "host", "path")
        .dropna()
        .groupBy(domain.alias("domain"), F.col("path").alias("prefix"))
        .agg(rule.alias("rule"))
    )
    max_lengths = F.max(F.size(F.split("domain", r"\."))), F.max(F.length("prefix"))
    max_labels, max_chars = (n or 1 for n in rules.agg(*max_lengths).first())
    site = F.substring_index("host", ".", -max_labels)
    stem = F.left("path", F.lit(max_chars))
    keyed_urls = urls.withColumns({"site": site, "stem": stem})

    join_keys = ["site", "stem"]
    domains = F.array(
        *(F.substring_index("site", ".", -n) for n in range(1, max_labels + 1))
    )
    stems = (
        keyed_urls.select(join_keys)
        .distinct()
        .withColumn("domain", F.explode(F.array_distinct(domains)))
    )
    prefix_lengths = rules.select(
        "domain", F.length("prefix").alias("n_chars")
    ).distinct()
    candidates = join_lookup(stems, prefix_lengths, ["domain"]).where(
        F.col("n_chars") <= F.length("stem")
    )
    candidates = candidates.withColumn("prefix", F.left("stem", "n_chars"))
    matches = join_lookup(candidates, rules, ["domain", "prefix"])
    best_matches = matches.groupBy(join_keys).agg(F.max("rule").alias("best"))
    return join_lookup(keyed_urls, best_matches, join_keys, "left").select(
        *urls.columns, "best.rule", "best.verdict"
    )


def _advance_to_next_fork(shapes: DataFrame, n_partitions: int) -> DataFrame:
    """Extend each ``template`` to the next branch point and pop that ``segment`` from ``rest``.

    A branch without siblings is never merged, so the common prefix needs no testing. ``segment``
    is null for shapes that end within that prefix.
    """
    parent_keys = ["host", "template"]
    # 0xFF never occurs in UTF-8, so appending it sorts a path after its extensions. The minimum and
    # maximum paths then diverge at the first branch point, not where a shorter path simply ends.
    segments = F.col("rest").cast("array<binary>")
    min_path = F.min(F.array_append(segments, F.lit(b"\xff")))
    max_path = F.max(segments)
    segments_equal = F.zip_with(
        "least", "greatest", lambda left, right: left.eqNullSafe(right)
    )
    prefixes = shapes.groupBy(*parent_keys).agg(
        min_path.alias("least"), max_path.alias("greatest")
    )
    prefixes = prefixes.select(
        *parent_keys, (F.array_position(segments_equal, False) - 1).alias("n_shared")
    )

    n_shared = F.col("n_shared").cast("int")
    return join_lookup(
        shapes, prefixes.coalesce(n_partitions), parent_keys
    ).withColumns(
        {
            "template": F.concat_ws("/", "template", F.slice("rest", 1, n_shared)),
            "segment": F.get("rest", n_shared),
            "rest": F.slice("rest", n_shared + 2, F.size("rest")),
        }
    )


def _find_branches_to_merge(
    shapes: DataFrame, min_support: int, max_z: float, n_partitions: int
) -> DataFrame:
    """Return the ``segment`` values under each ``template`` to merge into a ``wildcard``."""
    parent_keys = ["host", "template"]
    branches = (
        shapes.dropna(subset="segment")
        .groupBy(*parent_keys, "segment")
        .agg(*_sum_counts())
    )
    branches = materialize(branches.coalesce(n_partitions))
    parent_totals = (
        branches.groupBy(*parent_keys).agg(*_sum_counts("all_")).coalesce(n_partitions)
    )

    # Two-proportion z-test of the branch against its siblings, arranged to avoid division by zero.
    n = F.col("n_labelled")
    n_all = F.col("all_n_labelled")
    pooled_rate = F.try_divide("all_n_bad", n_all)
    variance = pooled_rate * (1 - pooled_rate) * n * F.try_divide(n_all - n, n_all)
    is_similar = (
        (n > 0)
        & (n < n_all)
        & (F.abs(F.col("n_bad") - n * pooled_rate) <= max_z * F.sqrt(variance))
    )
    is_rare = F.col("n_urls") < min_support
    mergeable = join_lookup(branches, parent_totals, parent_keys).where(
        is_similar | is_rare
    )

    eligible_parents = (
        mergeable.groupBy(*parent_keys)
        .count()
        .where(F.col("count") > 1)
        .coalesce(n_partitions)
    )
    to_merge = join_lookup(mergeable, eligible_parents, parent_keys, "left_semi")
    return to_merge.select(*parent_keys, "segment", F.lit("*").alias("wildcard"))


def _with_purity(shapes: DataFrame, prior_weight: float) -> DataFrame:
    """Return each shape with its ``template`` and that template's ``n_labelled`` and ``purity``."""
    prior = (
        shapes.agg(F.try_divide(F.sum("n_bad"), F.sum("n_labelled"))).first()[0] or 0.0
    )
    purity = F.try_divide(
        F.col("n_bad") + prior_weight * prior, F.col("n_labelled") + prior_weight
    )
    templates = shapes.groupBy("host", "template").agg(*_sum_counts())
    templates = templates.select(
        "host", "template", "n_labelled", purity.alias("purity")
    )
    return join_lookup(shapes.drop(*_COUNT_COLUMNS), templates, ["host", "template"])
