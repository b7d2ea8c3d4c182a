"""Test URL rule matching and evaluate the classifier on held-out URLs. All URLs are synthetic."""

import re
from collections import Counter
from math import log2
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from crewload.llm import plans, url_filter
from crewload.llm.url_filter import (
    ALLOW,
    BLOCK,
    FEATURES,
    UrlRule,
    classify_urls,
    label_by_host,
    cross_validate_by_host,
    train_url_model,
)
from tests.helpers import tuples
from tests.llm.corpus import make_corpus_df, sort_rows, ascii_lower, write_corpus

LONG_PATH = "/de/" + "é/" * 50_000
CASES = [
    (
        "https://WWW.Example.ORG/es/1?x",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    (
        "http://example.org/en/12#top",
        "example.org",
        "/en/12",
        "example.org/en/1",
        BLOCK,
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", ALLOW),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("x://com/fr/a\nb?u=y://org/", "com", "/fr/a\nb", "com/fr/", ALLOW),
    (f"http://É.com{LONG_PATH}", "É.com", LONG_PATH, "com/de/", BLOCK),
    ("http://example.org", "example.org", "", None, None),
    ("http://example.org?/es/", "example.org", "", None, None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, None),
    ("http://telecom/de/", "telecom", "/de/", None, None),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def generate_urls(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    words = "news garden river atlas music recipe travel forum".split()

    def generate_url(blocked: bool) -> str:
        def sample_spam_signal() -> bool:
            return rng.random() < (0.8 if blocked else 0.1)

        host = rng.choice(words) + (
            f"-{rng.getrandbits(40):x}" if sample_spam_signal() else ""
        )
        tld = rng.choice(["top", "xyz"] if sample_spam_signal() else ["org", "com"])
        path = "/".join(rng.choices(words, k=5 if sample_spam_signal() else 2))
        query = "&".join(
            f"p{n}={rng.randrange(9999)}"
            for n in range(4 if sample_spam_signal() else 1)
        )
        return f"https://{host}.{tld}/{path}?{query}"

    return [(n, generate_url(n % 3 == 0), n % 3 == 0) for n in range(count)]


def make_labelled_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "page_id long, url string, blocked boolean")


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[2]), (None, CASES[-1])]
    data_dir = write_corpus(
        tmp_path, pages=[(page_id, case[0]) for page_id, case in cases]
    )
    actual = plans.url_verdicts(spark, data_dir).collect()
    rule_matches = ((*row[:4], row.rule and row.verdict) for row in actual)
    assert sort_rows(rule_matches) == sort_rows(
        (page_id, *case[1:]) for page_id, case in cases
    )
    for row in actual:
        assert row.rule or row.verdict == (BLOCK if row.block_score > 0.5 else ALLOW)


def reference_url_match(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = ascii_lower(host)
    matches = [
        (rule.host + rule.path, rule.verdict)
        for rule in plans.URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, None)),
    )


def test_realistic_pages_are_blocked_by_rule_or_host(spark, larger_dir):
    pages = pq.read_table(f"{larger_dir}/pages.parquet").to_pylist()
    actual = plans.url_verdicts(spark, larger_dir).collect()
    expected = ((page["page_id"], *reference_url_match(page["url"])) for page in pages)
    assert sort_rows(
        (*row[:4], row.rule and row.verdict) for row in actual
    ) == sort_rows(expected)
    blocklist_pattern = re.compile("casino|bets|pills|adult|spam|ads-")
    confusion = Counter(
        (bool(blocklist_pattern.search(r.host)), r.verdict)
        for r in actual
        if not r.rule
    )
    assert (
        confusion[True, BLOCK] > 10 * confusion[True, ALLOW]
        and confusion[False, BLOCK] < confusion.total() / 100
    )


def test_hosts_are_labelled_by_whole_words(spark, tmp_path):
    urls = [
        "http://M.Casino7.test/",
        "x://a-ads.test",
        "http://roads.test/casino",
        "casino",
        None,
    ]
    labels = label_by_host(
        make_corpus_df(spark, tmp_path, list(enumerate(urls)), "pages")
    )
    assert dict(labels.collect()) == dict(
        zip(urls, [True, True, False, None, None], strict=True)
    )


def test_model_generalizes_to_unseen_hosts(spark, larger_dir):
    labels = label_by_host(plans.read_corpus(spark, larger_dir, "pages"))
    metrics = cross_validate_by_host(labels, trees=5).first()
    assert (
        min(metrics.precision, metrics.recall) > 0.9 and metrics.wrongly_blocked < 0.01
    )
    assert metrics.accuracy > metrics.always_allowing


def test_sql_tree_scores_match_mllib(spark, monkeypatch):
    fitted_models = []
    original_fit = GBTClassifier.fit

    def fit_and_capture(estimator, df):
        fitted_models.append(original_fit(estimator, df))
        return fitted_models[0]

    monkeypatch.setattr(GBTClassifier, "fit", fit_and_capture)
    model = train_url_model(make_labelled_df(spark, generate_urls(3, 400)), trees=8)
    scored = model.score(
        url_filter._extract_lexical_features(
            make_labelled_df(spark, generate_urls(4, 200)), "page_id"
        )
    )
    examples = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(scored)
    rows = fitted_models[0].transform(examples).collect()
    assert len({row.block_score for row in rows}) > 10
    assert all(
        row.block_score == pytest.approx(row.probability[1], abs=1e-6) for row in rows
    )


def test_model_is_accurate_on_held_out_urls(spark):
    model = train_url_model(
        make_labelled_df(spark, generate_urls(1, 1500)), max_training_rows=1000
    )
    predictions = classify_urls(
        make_labelled_df(spark, generate_urls(2, 600)), [], model
    ).collect()
    assert (
        sum((row.verdict == BLOCK) == (row.page_id % 3 == 0) for row in predictions)
        > 0.92 * 600
    )


@pytest.mark.parametrize(
    ("label", "verdict"), [(True, BLOCK), (False, ALLOW), (None, ALLOW)]
)
def test_handles_single_class_labels_and_tied_rules(spark, tmp_path, label, verdict):
    model = train_url_model(make_labelled_df(spark, [(1, "http://a.org/", label)]))
    rules = [UrlRule(BLOCK, "b.org", "/"), UrlRule(ALLOW, "b.org", "/")]
    rules += [UrlRule(ALLOW, "org", "/xy")]
    pages = make_corpus_df(
        spark, tmp_path, [(1, "http://c.net/"), (2, "http://b.org/xy")], "pages"
    )
    classified = classify_urls(pages, rules, model).select("page_id", "rule", "verdict")
    assert tuples(classified) == [(1, None, verdict), (2, "b.org/", BLOCK)]


def test_entropy_is_in_bits_per_character(spark):
    texts = ["", "aaaa", "abab", "http://é😀.example/\n1"]
    actual = (
        spark.range(1)
        .select(*(url_filter._entropy(F.lit(text)) for text in texts))
        .first()
    )
    distributions = (
        [count / len(text) for count in Counter(text).values()] for text in texts
    )
    assert list(actual) == pytest.approx(
        [-sum(p * log2(p) for p in probs) for probs in distributions]
    )
