"""Allow or block URLs by explicit rules, falling back to boosted trees on lexical features.

The trees are trained with MLlib and then converted to CASE expressions, so inference runs as plain
generated SQL.
"""

import operator
import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewload.llm.documents import materialize_and_clean_shuffles
from crewload.llm.expressions import let, extract_matches, url_host, url_path
from crewload.operators.skew import broadcast_if_small, find_hot_keys, salted_join
from crewload.session import cached

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains with path prefix ``path``."""

    verdict: str
    host: str
    path: str


# Keywords common in the hostnames of gambling, drug, adult, spam and advertising sites.
UNWANTED_HOST_WORDS = (
    *("casino", "poker", "slots", "bets", "betting"),
    *("pills", "viagra"),
    *("adult", "porn", "xxx"),
    *("spam", "warez"),
    *("ads", "adserver", "popunder"),
)

FEATURES = (
    "length",
    "host_length",
    "host_depth",
    "path_depth",
    "digit_ratio",
    "host_hyphens",
    "path_hyphens",
    "entropy",
    "parameters",
    "extension_length",
    "suffix_length",
    "suffix_share",
    "suffix_block_rate",
)

# Prior weight, in URLs, for smoothing each suffix's block rate towards the overall rate.
_SUFFIX_PRIOR_URLS = 20
_TREE_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character from run lengths of the sorted characters."""

    def find_run_ends(chars: Column) -> Column:
        ends = F.transform(
            chars, lambda c, i: F.when(~c.eqNullSafe(F.get(chars, i + 1)), i + 1)
        )
        return F.array_compact(ends)

    def compute_entropy(ends: Column) -> Column:
        def get_probability(end: Column, i: Column) -> Column:
            return (end - F.coalesce(F.get(ends, i - 1), F.lit(0))) / F.element_at(
                ends, -1
            )

        return F.aggregate(
            F.transform(ends, get_probability),
            F.lit(0.0),
            lambda acc, p: acc - p * F.log2(p),
        )

    return let(
        let(F.sort_array(extract_matches(text, "(?s).")), find_run_ends),
        compute_entropy,
    )


def _extract_lexical_features(urls: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return ``passthrough_col`` along with the components and lexical features of each ``url``."""
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    suffix = F.substring_index(F.regexp_replace(host, r":\d*$", ""), ".", -1)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    features = {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_depth": F.regexp_count(host, F.lit("[^.]+")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]"))
        / F.greatest(F.length(url), F.lit(1)),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "path_hyphens": F.regexp_count(path, F.lit("-")),
        "entropy": _entropy(url),
        "parameters": F.regexp_count(query, F.lit("[^&]+")),
        "extension_length": F.length(F.regexp_extract(path, r"\.([^./]*)$", 1)),
        "suffix_length": F.length(suffix),
        "suffix": F.xxhash64(suffix),
    }
    return (
        urls.select(
            passthrough_col, F.coalesce(url.cast("string"), F.lit("")).alias("url")
        )
        .withColumns({"host": url_host(url), "path": url_path(url)})
        .withColumns(features)
    )


def _add_suffix_features(
    df: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    joined = salted_join(
        df, suffix_stats, ["suffix"], "left", hot=find_hot_keys(df, ["suffix"])
    )
    return joined.fillna({"suffix_share": 0.0, "suffix_block_rate": block_rate})


def _tree_to_sql(nodes: Iterator[re.Match]) -> str:
    """Consume the next subtree from the preorder ``nodes`` and return it as a CASE expression."""
    feature, threshold, leaf = next(nodes).groups()
    if leaf:
        return f"{leaf}D"
    condition = f"{FEATURES[int(feature)]} <= {threshold}D"
    return f"CASE WHEN {condition} THEN {_tree_to_sql(nodes)} ELSE {_tree_to_sql(nodes)} END"


@dataclass(frozen=True)
class UrlModel:
    """Weighted trees as SQL expressions, with the host suffix statistics used in training."""

    trees: tuple[str, ...]
    suffixes: DataFrame
    block_rate: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``block_score``, from 0 to 1, to a DataFrame of lexical features."""
        score = F.lit(self.block_rate)
        if self.trees:
            score = 1 / (1 + F.exp(-2 * reduce(operator.add, map(F.expr, self.trees))))
        features_df = _add_suffix_features(df, self.suffixes, self.block_rate)
        return features_df.withColumn("block_score", F.round(score, 6))


def train_url_model(
    labelled_urls: DataFrame,
    trees: int = 20,
    depth: int = 3,
    max_training_rows: int = 100_000,
) -> UrlModel:
    """Train gradient-boosted trees on rows of ``url`` and the boolean label ``blocked``.

    Suffix statistics use all labelled rows. The trees are trained on at most ``max_training_rows``,
    sampled by URL hash so the model does not depend on partitioning. Rows with a null label and
    duplicate rows are dropped. If only one class is present, the model always predicts it; with no
    labels, it allows every URL.
    """
    distinct_urls = (
        labelled_urls.select("url", "blocked").filter("blocked IS NOT NULL").distinct()
    )
    label = F.col("blocked").cast("double").alias("label")
    features_df = _extract_lexical_features(
        materialize_and_clean_shuffles(distinct_urls, "labelled-urls"), label
    )
    total_count, block_rate = features_df.agg(
        F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
    ).first()
    suffix_count = F.count("*")
    prior_weight = _SUFFIX_PRIOR_URLS
    stats_df = features_df.groupBy("suffix").agg(
        (suffix_count / max(total_count, 1)).alias("suffix_share"),
        (
            (F.sum("label") + prior_weight * block_rate) / (suffix_count + prior_weight)
        ).alias("suffix_block_rate"),
    )
    suffix_stats = broadcast_if_small(
        materialize_and_clean_shuffles(stats_df, "url-suffixes")
    )
    if block_rate in (0, 1):
        return UrlModel((), suffix_stats, block_rate)
    sample = features_df.orderBy(F.xxhash64("url"), "label").limit(max_training_rows)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = assembler.transform(
        _add_suffix_features(sample, suffix_stats, block_rate)
    )
    with cached(examples.select("features", "label")) as train_df:
        gbt_model = GBTClassifier(
            maxIter=trees, maxDepth=depth, stepSize=0.2, seed=0
        ).fit(train_df)
    weighted_trees = (
        f"{weight}D * {_tree_to_sql(_TREE_NODE.finditer(tree.toDebugString))}"
        for weight, tree in zip(gbt_model.treeWeights, gbt_model.trees, strict=True)
    )
    return UrlModel(tuple(weighted_trees), suffix_stats, block_rate)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return ``(name, verdict)`` of the longest rule matching ``host`` and ``path``, or null."""
    dotted_host = F.concat(F.lit("."), F.col("host"))
    sorted_rules = sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK)
    )
    rule_matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in reversed(sorted_rules)
    )
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name:string,verdict:string>")
    )


def label_by_host(
    pages: DataFrame, keywords: Collection[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Label each ``url`` as ``blocked`` if any alphabetic token of its host is in ``keywords``.

    These are weak labels for an unannotated crawl. URLs without a host get a null label.
    """
    host = url_host(F.col("url").cast("string"))
    has_keyword = F.arrays_overlap(
        extract_matches(host, "[a-z]+"), F.lit(sorted(keywords)).cast("array<string>")
    )
    return pages.select("url", F.when(host != "", has_keyword).alias("blocked"))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, max_score: float = 0.5
) -> DataFrame:
    """Classify each URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each row.
    The longest matching rule takes precedence, with ties broken by longer host, then block over
    allow. If no rule matches, the URL is blocked when its model score exceeds ``max_score``.

    URLs that are null, empty or missing ``://`` get an empty host and path and fall back to the
    model. URLs are never truncated. Duplicate rows and rows with null IDs each produce an output
    row. Extra columns are ignored, and empty input returns an empty DataFrame.
    """
    scored = model.score(_extract_lexical_features(pages, F.col("page_id")))
    predicted_verdict = F.when(F.col("block_score") > max_score, BLOCK).otherwise(ALLOW)
    return scored.withColumn("fit", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        F.col("fit.name").alias("rule"),
        F.coalesce("fit.verdict", predicted_verdict).alias("verdict"),
        "block_score",
    )


def cross_validate_by_host(
    labelled_urls: DataFrame,
    num_folds: int = 3,
    max_score: float = 0.5,
    **train_kwargs: int,
) -> DataFrame:
    """Run k-fold cross-validation grouped by host and return a single row of metrics.

    Hosts are hashed into ``num_folds`` folds, and each fold is scored by a model trained on the
    others. The metrics are ``precision`` and ``recall`` for the blocked class, ``wrongly_blocked``
    (false positive rate), ``accuracy`` and ``always_allowing`` (accuracy of an allow-all baseline).
    A metric is null if its denominator is zero.
    """
    valid_df = labelled_urls.filter("blocked IS NOT NULL")
    label = F.col("blocked")
    fold = F.pmod(F.xxhash64(url_host(F.col("url"))), num_folds)
    models = (
        train_url_model(valid_df.filter(fold != n), **train_kwargs)
        for n in range(num_folds)
    )
    scored_folds = (
        model.score(_extract_lexical_features(valid_df.filter(fold == n), label))
        for n, model in enumerate(models)
    )
    prediction = F.col("block_score") > max_score
    metric_indicators = {
        "precision": F.when(prediction, label),
        "recall": F.when(label, prediction),
        "wrongly_blocked": F.when(~label, prediction),
        "accuracy": label == prediction,
        "always_allowing": ~label,
    }
    metrics = (
        F.avg(indicator.cast("double")).alias(name)
        for name, indicator in metric_indicators.items()
    )
    return reduce(DataFrame.union, scored_folds).agg(*metrics)
