"""Document-level and host-level quality filtering.

When most of a host's pages fail a quality rule, its remaining pages are rejected too. Each host's
failure rate is shrunk towards the mean across hosts using a beta prior fitted to the corpus, so a
few bad pages do not exclude a small host, while a large host stays close to its observed rate.
"""

from collections.abc import Callable
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewload.llm.documents import (
    KEY_COLUMNS,
    select_keyed_text,
    materialize_and_clean_shuffles,
    anti_join_stored,
    row_as_struct,
)
from crewload.llm.expressions import (
    NON_WHITESPACE_PATTERN,
    ascii_lower,
    let,
    extract_matches,
    positions,
    total,
    url_host,
)
from crewload.operators.skew import broadcast_if_small, find_hot_keys, salted_join

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_WORDS_PERCENT = 20
MAX_SYMBOLS_PER_100_WORDS = 10
MAX_DUPLICATE_LINES_PERCENT = 30

# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_WEIGHTS = (2.0, 1000.0)
# Enough bits to hold any array index.
_START_BITS = 32


class BetaPrior(NamedTuple):
    """Failure and pass pseudo-counts added to each host's observed counts."""

    alpha: float
    beta: float


def _get_window_words(words: Column, start: Column) -> list[Column]:
    """Get a window's words by index, which is much cheaper than slicing inside a lambda."""
    return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]


def _hash_windows(words: Column) -> Column:
    """Return sorted longs, each packing a window's hash (high bits) and start index (low bits)."""

    def pack_window(_: Column, start: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(*_get_window_words(words, start)), _START_BITS
        ).bitwiseOR(start)

    window_positions = positions(F.size(words) - (REPEAT_WINDOW - 1))
    return F.sort_array(F.transform(window_positions, pack_window))


def _filter_duplicate_entries(
    sorted_entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the entries of a sorted array whose ``key`` occurs more than once."""

    def is_duplicate(entry: Column, i: Column) -> Column:
        matches_prev, matches_next = (
            key(F.get(sorted_entries, i + offset)) == key(entry) for offset in (-1, 1)
        )
        return matches_prev | matches_next

    return F.filter(sorted_entries, is_duplicate)


def _count_repeated_words(words: Column, window_hashes: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Only windows with matching hashes are compared as text, which rules out hash collisions and
    keeps the count exact.
    """

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        window = F.concat_ws(" ", *_get_window_words(words, start))
        return F.struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW))

        return total(F.transform(starts, count_non_overlapping))

    candidates = F.transform(
        _filter_duplicate_entries(
            window_hashes, lambda packed: F.shiftright(packed, _START_BITS)
        ),
        unpack_window,
    )
    duplicates = let(
        F.sort_array(candidates),
        lambda windows: _filter_duplicate_entries(windows, itemgetter("window")),
    )
    return let(F.sort_array(duplicates["start"]), count_covered_words)


def _normalize_host(column: str) -> Column:
    source = F.col(column).cast("string")
    host = F.when(source.contains("://"), url_host(source)).otherwise(
        ascii_lower(source)
    )
    return F.nullif(F.regexp_replace(host, r"^www\.|:\d+$", ""), F.lit("")).alias(
        "host"
    )


def _compute_quality_signals(docs: DataFrame, host_column: str) -> DataFrame:
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    parsed = select_keyed_text(docs, _normalize_host(host_column)).withColumns(
        {
            "words": extract_matches(text, NON_WHITESPACE_PATTERN),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
            ),
        }
    )
    hashed = parsed.withColumn("hashed", _hash_windows(words))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, F.col("hashed")),
    }
    return hashed.select(
        *KEY_COLUMNS,
        "host",
        *(expr.cast("long").alias(name) for name, expr in counts.items())
    )


def _add_failure_flags(signals: DataFrame) -> DataFrame:
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_WORDS_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    symbols_failed = 100 * F.col("n_symbols") > MAX_SYMBOLS_PER_100_WORDS * n_words
    lines_failed = 100 * F.col("n_dup_lines") > MAX_DUPLICATE_LINES_PERCENT * F.col(
        "n_lines"
    )
    return signals.withColumns(
        {
            "base_failed": base_failed,
            "symbols_failed": symbols_failed,
            "any_failed": base_failed | symbols_failed | lines_failed,
        }
    )


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to the per-host ``failures / documents`` rates by the method of moments.

    Expected sampling variance is subtracted first. Hosts are weighted equally so that one very
    large host cannot dominate the prior. Returns a uniform prior if there are no hosts.
    """
    failure_rate = F.col("failures") / F.col("documents")
    mean, variance, mean_inverse_size = host_stats.agg(
        F.avg(failure_rate), F.var_pop(failure_rate), F.avg(1 / F.col("documents"))
    ).first()
    if mean is None:
        return BetaPrior(1.0, 1.0)
    min_weight, max_weight = _PRIOR_WEIGHTS
    excess_variance = variance - mean * (1 - mean) * mean_inverse_size
    weight = max_weight
    if excess_variance > 0 and mean_inverse_size < 1:
        weight = min(
            max(
                mean * (1 - mean) * (1 - mean_inverse_size) / excess_variance - 1,
                min_weight,
            ),
            max_weight,
        )
    return BetaPrior(mean * weight, (1 - mean) * weight)


def evaluate_document_quality(
    docs: DataFrame, host_column: str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Return each row's signals, ``base_failed``, ``host``, ``host_failure_rate`` and ``kept``.

    A document fails the document-level checks if it is too short or repetitive (``base_failed``) or
    has too many symbols (``symbols_failed``). These checks and a duplicate-line check count towards
    its host's failure rate. A document is kept if it passes the document-level checks and its host's
    smoothed failure rate is at most ``max_failure_rate``.

    ``host_column`` contains host names or URLs. Rows with a null or empty host skip the host check.
    Null or empty text has no words and fails, and long text is never truncated. Duplicate rows are
    each counted and each produce a result, regardless of id. Extra columns are ignored, and empty
    input returns an empty DataFrame.
    """
    signals = _add_failure_flags(
        materialize_and_clean_shuffles(
            _compute_quality_signals(docs, host_column), "quality-signals"
        )
    )
    host_counts = (
        signals.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"), F.count_if("any_failed").alias("failures")
        )
    )
    # Use a fixed-width digest as the join key so that the host count bounds the broadcast size.
    host_digest = F.unhex(F.md5("host"))
    host_stats = materialize_and_clean_shuffles(
        host_counts.withColumn("site", host_digest).drop("host"), "quality-hosts"
    )
    alpha, beta = fit_prior(host_stats)
    smoothed_rate = F.round(
        (F.col("failures") + alpha) / (F.col("documents") + (alpha + beta)), 9
    )
    host_rates = broadcast_if_small(
        host_stats.select("site", smoothed_rate.alias("host_failure_rate"))
    )
    keyed_signals = signals.withColumn("site", host_digest)
    host_passed = F.coalesce(
        F.col("host_failure_rate") <= max_failure_rate, F.lit(True)
    )
    return (
        salted_join(
            keyed_signals,
            host_rates,
            ["site"],
            "left",
            hot=find_hot_keys(keyed_signals, ["site"]),
        )
        .withColumn(
            "kept", ~F.col("base_failed") & ~F.col("symbols_failed") & host_passed
        )
        .drop("site")
    )


def drop_low_quality(
    docs: DataFrame, host_column: str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_document_quality`, with all columns unchanged."""
    rejected = evaluate_document_quality(docs, host_column, max_failure_rate).filter(
        "NOT kept"
    )
    host_digest = F.unhex(F.md5("host"))
    keyed_docs = select_keyed_text(
        docs, _normalize_host(host_column), row_as_struct()
    ).withColumn("site", host_digest)
    return anti_join_stored(
        keyed_docs, rejected.withColumn("site", host_digest), [*KEY_COLUMNS, "site"]
    ).select("row.*")
