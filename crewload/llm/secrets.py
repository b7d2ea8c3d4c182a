"""Credential detection and masking, using a trigram index to skip most rules on most texts.

Only candidate documents are joined to the index results. Other documents are not shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewload.llm.documents import (
    KEY_COLUMNS,
    select_keyed_text,
    materialize_and_clean_shuffles,
    row_as_struct,
    left_join_stored,
)
from crewload.llm.expressions import extract_matches, prefix_scan, span, substrings
from crewload.llm.trigrams import (
    MATCH_ALL,
    Query,
    build_trigram_index,
    build_trigram_query,
)


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret. ``pattern`` must behave the same in Java and Python.

    The secret is the capture ``group``, which must end where the match ends. A match whose secret
    is shorter than ``min_length`` still consumes its text, but is not reported. With
    ``whole_match``, a finding spans the entire match instead of just the secret.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Documented formats of widely used tokens.
TOKEN_RULES = (
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", "[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule(
        "jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"
    ),
    SecretRule("bearer", "Bearer ([A-Za-z0-9._~+/=-]{20,})", group=1),
    SecretRule("url_password", r"://[^\t-\r /:@]+:([^\t-\r /@]+)(?=@)", group=1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\r\n]{32,})",
        1,
    ),
)
RULES = BASE_RULES + TOKEN_RULES

_FINDINGS_SCHEMA = "array<struct<start:int,rule:int,end:int,kind:string>>"


def _verified(rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's findings. End offsets are the cumulative sum of gap and match lengths."""
    text = F.col("text")
    gaps = F.split(text, rule.pattern)
    matches = extract_matches(text, rule.pattern)
    strides = F.zip_with(
        gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
    )

    def build_finding(end: Column, lengths: Column) -> Column:
        start = end - lengths["match" if rule.whole_match else "secret"]
        finding = F.struct(start, F.lit(rule_index), end, F.lit(rule.kind))
        return F.when(lengths["secret"] >= rule.min_length, finding)

    match_lengths = F.zip_with(
        matches,
        extract_matches(text, rule.pattern, rule.group),
        lambda match, secret: F.struct(
            F.length(match).alias("match"), F.length(secret).alias("secret")
        ),
    )
    findings = F.zip_with(
        prefix_scan(F.array_compact(strides)), match_lengths, build_finding
    ).cast(_FINDINGS_SCHEMA)
    return F.when(text.rlike(rule.pattern), F.array_compact(findings))


def _find_candidate_documents(
    docs: DataFrame, queries: Sequence[Query], index: DataFrame | None
) -> DataFrame:
    """Return keys of documents whose postings satisfy a query, with the rule indices in ``rules``."""
    trigrams = set().union(*(query.trigrams() for query in queries))
    if index is None:
        index = build_trigram_index(docs, trigrams)
    matched_rules = (
        F.when(query.holds_for(F.col("present")), rule_index)
        for rule_index, query in enumerate(queries)
        if query != MATCH_ALL
    )
    return (
        index.filter(F.col("trigram").isin(sorted(trigrams)))
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_set("trigram").alias("present"))
        .select(
            *KEY_COLUMNS,
            F.array_compact(F.array(*matched_rules).cast("array<int>")).alias("rules")
        )
        .filter(F.size("rules") > 0)
    )


def _scan(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    findings = [
        F.when(
            F.lit(query == MATCH_ALL) | F.array_contains("rules", i), _verified(rule, i)
        )
        for i, (rule, query) in enumerate(zip(rules, queries, strict=True))
    ]
    candidates = materialize_and_clean_shuffles(
        _find_candidate_documents(docs, queries, index), "secret-candidates"
    )
    # Extract the text from the row struct after the join to avoid shuffling it twice.
    return (
        left_join_stored(
            select_keyed_text(docs, row_as_struct()).drop("text"), candidates
        )
        .withColumn("text", F.col("row.text").cast("string"))
        .withColumn(
            "secrets", F.sort_array(F.flatten(F.array_compact(F.array(*findings))))
        )
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of ``(start, rule, end, kind)``.

    A rule runs only on texts whose trigram postings satisfy its query; rules with no required
    trigrams run on every text. ``index`` may be a stored ``build_trigram_index`` result for the
    same documents. Matches are leftmost and non-overlapping within a rule. Spans cover the secret,
    or the entire match for ``whole_match`` rules such as ``assign``. They are end-exclusive code
    point ranges, sorted by start and then by the order of ``rules``.

    Null or empty texts have no secrets; long texts are never truncated. Duplicate rows and rows
    with null or duplicate ids each get their own result. Extra columns are ignored, and empty
    input produces empty output.
    """
    return _scan(docs, rules, index).select("doc_id", "secrets")


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    mask: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace secrets found by :func:`find_secrets` with ``mask``, keeping all rows and columns.

    Overlapping or adjacent secrets share one mask, and ``length_column`` is updated to the new
    character count. In assignments, only the value is masked. Rows without secrets, including
    those with null text, are unchanged.
    """
    rules = [rule._replace(whole_match=False) for rule in rules]
    text, secrets = F.col("text"), F.col("secrets")
    gap_starts = F.array_prepend(prefix_scan(secrets["end"], F.greatest), 0)
    gaps = F.zip_with(
        gap_starts, F.array_append(secrets["start"], F.length(text)), span
    )
    unmasked_spans = F.filter(
        gaps, lambda s, i: (s["start"] < s["end"]) | i.isin(0, F.size(secrets))
    )
    masked = F.col("row").withField(
        "text", F.array_join(substrings(text, unmasked_spans), mask)
    )
    if length_column:
        masked = masked.withField(length_column, F.length(masked["text"]))
    row = F.when(F.size(secrets) > 0, masked).otherwise(F.col("row"))
    return _scan(docs, rules, index).select(row.alias("row")).select("row.*")
