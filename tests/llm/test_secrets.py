"""Tests for secret scanning against a brute-force regex scan. All credentials here are fake."""

import re
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crewload.llm import plans
from crewload.llm.secrets import (
    RULES,
    TOKEN_RULES,
    SecretRule,
    find_secrets,
    mask_secrets,
)
from crewload.llm.trigrams import (
    MATCH_ALL,
    Query,
    build_trigram_index,
    build_trigram_query,
)
from tests.helpers import tuples
from tests.llm.corpus import (
    sha256_hex,
    make_corpus_df,
    sort_rows,
    with_edge_cases,
    write_corpus,
)

REFERENCE_BASE_RULES = [
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)""",
        2,
        6,
        whole_match=True,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", "[0-9a-f]+", 0, 24),
]
HEX = "0123456789abcdef01234567"
FRAGMENTS = [
    "Token",
    "password",
    "API_KEY",
    "apikey",
    "ſecret",
    "toKen",
    "=",
    ": ",
    '"',
    " ",
    "😀",
]
FRAGMENTS += ["=", "abcde", "abcdef", HEX, HEX[1:], "AKIA", "X" * 15, "7", "\n", "İ"]
TOKENS = [
    f"ghp_{'x' * 36}",
    "xoxb-0000-00000-xxxx",
    f"AIza{'x' * 35}",
    f"sk_live_{'x' * 16}",
    "eyJxx.eyJxx.xx",
    f"Bearer {'x' * 20}",
    "db://ann:hunter2@host",
    f"-----BEGIN RSA PRIVATE KEY-----\n{'x' * 64}\n-----END RSA PRIVATE KEY-----",
]


def spans(text: str | None, rules: list[SecretRule]) -> list[str]:
    matches = sorted(
        (match.start(reported_group), rule_index, match.end(reported_group), rule.kind)
        for rule_index, rule in enumerate(rules)
        for reported_group in [0 if rule.whole_match else rule.group]
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, end, kind in matches]


def matches_query(text: str, query: Query | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, term) for term in query.terms
    )


def test_secret_scan_matches_brute_force(spark, tmp_path, sample_texts):
    rng = Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(300)]
    texts += [f"😀 {token} é" for token in TOKENS]
    texts += ["token=token: abcdefgh", f"é {HEX} " * 20_000]
    rows = with_edge_cases(texts + sample_texts)
    expected = []
    for doc_id, text in rows:
        base_spans, all_spans = spans(text, REFERENCE_BASE_RULES), spans(
            text, [*REFERENCE_BASE_RULES, *TOKEN_RULES]
        )
        counts = (
            sum(span.startswith(rule.kind) for span in base_spans)
            for rule in REFERENCE_BASE_RULES
        )
        expected.append(
            (doc_id, *counts, sha256_hex(",".join(base_spans)), ",".join(all_spans))
        )
    assert all(any(rule.kind in row[-1] for row in expected) for rule in RULES)
    result_df = plans.secret_scan(spark, write_corpus(tmp_path, documents=rows))
    assert tuples(result_df) == sort_rows(expected)


def test_assignment_span_includes_key_and_min_length_applies_to_value(spark, tmp_path):
    rows = [(1, f'😀 Token = "{HEX}" password=short')]
    result_df = plans.secret_scan(spark, write_corpus(tmp_path, documents=rows))
    expected_spans = "assign:2:35,hex:11:35"
    assert tuples(result_df) == [
        (1, 1, 0, 1, sha256_hex(expected_spans), expected_spans)
    ]


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in RULES),
        *(
            "ab(cd|)ef",
            "(abc)*def",
            "(ab){2,}c",
            "abc|.x",
            "a[bc]d[^e]fgh",
            "x?y?z?abc",
            "aéb.cde",
        ),
        r"\bkey(_id|_secret)?=[ab][cd][ef][gh]z",
    ],
)
def test_every_regex_match_satisfies_trigram_query(pattern):
    query = build_trigram_query(pattern)

    @settings(
        max_examples=15,
        deadline=None,
        database=None,
        suppress_health_check=[*HealthCheck],
    )
    @given(st.from_regex(re.compile(pattern, re.ASCII)))
    def check(text):
        assert matches_query(text, query)

    check()


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert not matches_query("pass the word", build_trigram_query(RULES[0].pattern))


def test_prebuilt_index_selects_candidates_for_new_rule(spark, tmp_path):
    docs_df = make_corpus_df(
        spark, tmp_path, [(1, "é PIN 1234"), (2, "no pin"), (3, "PIN 9999")]
    )
    rule = SecretRule("pin", r"PIN (\d+)", group=1)
    index = build_trigram_index(docs_df.filter("doc_id < 3"))
    result_df = find_secrets(docs_df, [rule], index).selectExpr(
        "doc_id", "inline(secrets)"
    )
    assert tuples(result_df) == [(1, 6, 0, 10, "pin")]


def test_masking_merges_overlapping_secrets_and_preserves_other_text(spark, tmp_path):
    masked_by_text = {
        f'😀 token = "{HEX}" and {HEX}': '😀 token = "#" and #',
        f"\ufeff{HEX} password={HEX}.x": "\ufeff# password=#",
        HEX: "#",
    }
    result_df = mask_secrets(
        make_corpus_df(spark, tmp_path / "in", with_edge_cases(masked_by_text)),
        mask="#",
    )
    expected_df = make_corpus_df(
        spark, tmp_path / "out", with_edge_cases(masked_by_text.values())
    )
    assert result_df.columns == expected_df.columns and tuples(result_df) == tuples(
        expected_df
    )


def test_masking_shuffles_text_only_inside_row_struct(spark, tmp_path):
    masked_df = mask_secrets(make_corpus_df(spark, tmp_path, [(1, HEX)]))
    plan = masked_df._sc._jvm.PythonSQLUtils.explainString(
        masked_df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = " ".join(re.findall(r"Exchange\nInput.*", plan))
    assert re.findall(r"\b(row|text)#", exchange_inputs) == ["row"]
