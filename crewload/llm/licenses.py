"""License notice detection by diagonal voting.

Each document's word k-grams are joined to those of the notice templates. Each match votes for its
diagonal: the word offset at which the notice would start in the document. Insertions and deletions
shift the diagonal slightly, so votes from neighbouring diagonals are merged. Candidate spans with
enough votes are then verified against the template.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewload.llm.documents import (
    KEY_COLUMNS,
    select_keyed_text,
    listed,
    materialize_and_clean_shuffles,
)
from crewload.llm.expressions import (
    WORD_PATTERN,
    ascii_lower,
    let,
    extract_matches,
    positions,
)
from crewload.llm.license_notices import NOTICES, Notice
from crewload.operators.skew import salted_join

GRAM_WORDS = 3
# Diagonals are merged when their gap is at most a quarter of the notice length, up to this cap.
MAX_DRIFT_WORDS = 8
MIN_VOTE_SHARE = 0.4
# Limits the size of the broadcast notices. The full texts of all common licenses fit within it.
MAX_NOTICE_CHARS = 8_000_000

_NOTICES_SCHEMA = (
    "array<struct<notice:int,label:string,text:string,essence:string,exact:boolean>>"
)


def _extract_words(column: str = "text") -> Column:
    return extract_matches(ascii_lower(F.col(column)), WORD_PATTERN)


def _join_and_pad_words(words: Column | str) -> Column:
    """Join words with spaces and pad both ends, so substring checks match whole words only."""
    return F.concat_ws(" ", F.lit(""), words, F.lit(""))


def _hash_ngrams(words: Column, k: Column | int) -> Column:
    return F.transform(
        positions(F.size(words) - k + 1), lambda i: F.xxhash64(F.slice(words, i, k))
    )


def _build_templates(spark: SparkSession, notices: Sequence[Notice]) -> DataFrame:
    if sum(len(notice.text) for notice in notices) > MAX_NOTICE_CHARS:
        raise ValueError(
            f"the notices exceed {MAX_NOTICE_CHARS} characters; scan in several runs"
        )
    rows = [
        (notice_id, *notice) for notice_id, notice in enumerate(dict.fromkeys(notices))
    ]
    notices_literal = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    typed_notices = notices_literal.cast(_NOTICES_SCHEMA)
    length = F.size("words")
    max_drift = F.when(F.col("exact"), 0).otherwise(
        F.least(length / 4, F.lit(MAX_DRIFT_WORDS))
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(typed_notices))
        .withColumns(
            {
                "words": _extract_words(),
                "essence": _join_and_pad_words(_extract_words("essence")),
            }
        )
        .drop("text")
        .withColumns(
            {
                "length": length,
                "k": F.least(length, F.lit(GRAM_WORDS)),
                "drift": max_drift,
            }
        )
        .filter("length > 0")
    )


def _compute_alignment_votes(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """Collect matched notice offsets and the first word offset per document, notice and diagonal."""
    ngram_sizes = [row.k for row in templates.select("k").distinct().collect()] or [
        GRAM_WORDS
    ]
    hashes = F.posexplode(_hash_ngrams(F.col("words"), F.col("k"))).alias(
        "place", "gram"
    )
    template_ngrams = templates.select("notice", hashes)
    ngrams_by_size = let(
        _extract_words(),
        lambda words: F.array(*(_hash_ngrams(words, k) for k in ngram_sizes)),
    )
    return (
        texts.select(*KEY_COLUMNS, F.explode(ngrams_by_size).alias("grams"))
        .select(*KEY_COLUMNS, F.posexplode("grams").alias("word", "gram"))
        .join(F.broadcast(template_ngrams), "gram")
        .groupBy(
            *KEY_COLUMNS, "notice", (F.col("word") - F.col("place")).alias("diagonal")
        )
        .agg(F.collect_set("place").alias("places"), F.min("word").alias("word"))
    )


def _find_candidate_spans(votes: DataFrame, templates: DataFrame) -> DataFrame:
    """Merge nearby diagonals and return each document's word ``spans`` that have enough votes."""
    diagonal_window = Window.partitionBy(*KEY_COLUMNS, "notice").orderBy("diagonal")
    starts_new_band = F.col("diagonal") - F.lag("diagonal").over(
        diagonal_window
    ) > F.col("drift")
    alignment = F.struct("word", "diagonal")
    return (
        votes.join(
            F.broadcast(templates.select("notice", "length", "k", "drift")), "notice"
        )
        .withColumn("apart", starts_new_band)
        .withColumn("band", F.count_if("apart").over(diagonal_window))
        .groupBy(*KEY_COLUMNS, "notice", "length", "k", "band")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias(
                "votes"
            ),
            F.greatest(F.min(alignment)["diagonal"], F.lit(0)).alias("start"),
            (F.max(alignment)["diagonal"] + F.col("length")).alias("end"),
        )
        .filter(F.col("votes") >= MIN_VOTE_SHARE * (F.col("length") - F.col("k") + 1))
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_list(F.struct("notice", "start", "end")).alias("spans"))
    )


def _verified(
    texts: DataFrame, candidates: DataFrame, templates: DataFrame
) -> DataFrame:
    """Keep spans that contain their notice's required phrase and add Levenshtein ``similarity``."""

    def extract_span_words(words: Column) -> Column:
        def attach_words(span: Column) -> Column:
            span_words = F.slice(words, span["start"] + 1, span["end"] - span["start"])
            return span.withField("found", span_words)

        return F.transform("spans", attach_words)

    span_text = F.concat_ws(" ", "found")
    template_text = F.concat_ws(" ", "words")
    distance = F.levenshtein(span_text, template_text) / F.greatest(
        F.length(span_text), F.length(template_text)
    )
    return (
        listed(texts, candidates)
        .select(*KEY_COLUMNS, F.inline(let(_extract_words(), extract_span_words)))
        .join(F.broadcast(templates), "notice")
        .filter(_join_and_pad_words("found").contains(F.col("essence")))
        .withColumns(
            {"end": F.col("start") + F.size("found"), "similarity": 1 - distance}
        )
        .select(*KEY_COLUMNS, "start", "end", "label", "similarity", "exact")
    )


def _resolve_overlapping_matches(spans: DataFrame) -> DataFrame:
    """Keep the most similar of any overlapping fuzzy matches, such as two variants of a license."""
    start_window = Window.partitionBy(*KEY_COLUMNS, "exact").orderBy("start")
    prev_max_end = F.max("end").over(
        start_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("apart", F.col("start") >= prev_max_end)
        .withColumn("passage", F.count_if("apart").over(start_window))
        .withColumn(
            "best",
            F.max("similarity").over(
                Window.partitionBy(*KEY_COLUMNS, "exact", "passage")
            ),
        )
        .filter("similarity = best")
    )


def find_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, min_similarity: float = 0.8
) -> DataFrame:
    """Detect license notices and return ``doc_id``, ``n_words`` and ``notices`` for each row.

    ``notices`` is a sorted array of ``(start, end, label, similarity, exact)`` with zero-based,
    end-exclusive word offsets. Matching ignores punctuation and ASCII case. Every occurrence of an
    exact notice is reported. A fuzzy match must contain its required phrase (``essence``) and reach
    ``min_similarity`` overall. Among overlapping fuzzy matches, the most similar is kept, including
    all ties.

    Null or empty text has no words or notices, and long text is never truncated. Duplicate rows and
    rows with null or duplicate ids each produce a result. Extra columns are ignored, and empty input
    returns an empty DataFrame.
    """
    texts = select_keyed_text(docs)
    templates = _build_templates(docs.sparkSession, notices)
    candidates = materialize_and_clean_shuffles(
        _find_candidate_spans(_compute_alignment_votes(texts, templates), templates),
        "license-candidates",
    )
    threshold = F.when(F.col("exact"), 1.0).otherwise(min_similarity)
    spans = _verified(texts, candidates, templates).filter(
        F.col("similarity") >= threshold
    )
    notice = F.struct("start", "end", "label", "similarity", "exact")
    matches = (
        _resolve_overlapping_matches(spans)
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_set(notice).alias("notices"))
    )
    n_words = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("n_words")
    return salted_join(
        texts.select(*KEY_COLUMNS, n_words), matches, KEY_COLUMNS, "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce(F.sort_array("notices"), F.array()).alias("notices"),
    )
