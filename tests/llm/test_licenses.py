"""Tests for license scanning: exact name matching against a naive search, and fuzzy notice matching."""

from random import Random

from crewload.llm import plans
from crewload.llm.license_notices import NOTICES, Notice
from crewload.llm.licenses import find_licenses
from tests.helpers import tuples
from tests.llm.corpus import (
    make_corpus_df,
    sort_rows,
    normalized_words,
    generate_text,
    sliding_windows,
    with_edge_cases,
    write_corpus,
)

LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def reference_license_scan(text: str | None) -> tuple:
    words = normalized_words(text)
    labels_by_position = {
        start: label
        for name, label in LICENSE_NAMES.items()
        for start, window in enumerate(sliding_windows(words, len(name.split())))
        if window == name.split()
    }
    first = min(labels_by_position, default=None)
    last = max(labels_by_position, default=None)
    return (
        len(words),
        len(labels_by_position),
        first,
        last,
        ",".join(sorted(set(labels_by_position.values()))),
    )


def test_finds_all_license_name_occurrences(spark, tmp_path):
    rng = Random(1)
    parts = ["MIT ", "mit-", "License", "license. ", "Apache_", "General\nPublic "]
    parts += ["é", "MİT ", " "]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(150)]
    rows = with_edge_cases([*texts, "mit license " * 3000])
    rows += rows[-5:] + [(None, "Apache License")]
    results = plans.license_scan(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    expected = ((doc_id, *reference_license_scan(text)) for doc_id, text in rows)
    assert sort_rows(row[:6] for row in results) == sort_rows(expected)
    assert all(r.labels == r.base_labels and r.score == bool(r.n_base) for r in results)


def test_labels_only_sample_texts_with_license_line(spark, tmp_path, sample_texts):
    corpus_dir = write_corpus(tmp_path, documents=list(enumerate(sample_texts)))
    for row in plans.license_scan(spark, corpus_dir).collect():
        text = sample_texts[row.doc_id]
        assert row[1:6] == reference_license_scan(text)
        assert bool(row.labels) == ("icense" in text or "rights reserved" in text)


def test_distinguishes_similar_notices(spark, tmp_path):
    notices = [notice for notice in NOTICES if not notice.exact]
    rows = [
        (n, f"{generate_text(n, 20)}. {notice.text}. {generate_text(-1, 9)}")
        for n, notice in enumerate(notices)
    ]
    result_df = find_licenses(make_corpus_df(spark, tmp_path, rows)).selectExpr(
        "doc_id", "inline(notices)"
    )
    assert tuples(result_df.filter("NOT exact").drop("exact")) == sort_rows(
        (n, 20, 20 + len(normalized_words(notice.text)), notice.label, 1.0)
        for n, notice in enumerate(notices)
    )


def test_does_not_label_similar_wording_for_other_licenses(spark, tmp_path):
    expected_labels = {
        "Licensed under the Elastic License, Version 2.0": "",
        "Licensed under the Artistic License, Version 2.0": "",
        "Released under the BSL License": "",
        "Released under the Summit License": "",
        "This Source Code Form is subject to the terms of the Eclipse Public License": "",
        "Redistribution and use in source and binary forms, with or without modification, are not "
        "permitted provided that the following conditions are met": "",
        "PDM 1.0 Universal": "",
        "SPDX-License-Identifier: EPL-2.0": "",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
        "Licensed under the Apache Licence, Version 2.0": "apache",
        "Licensed under the GNU Affero General Public Licence": "agpl",
    }
    result_df = plans.license_scan(
        spark, write_corpus(tmp_path, documents=list(enumerate(expected_labels)))
    )
    assert [row.labels for row in sorted(result_df.collect())] == list(
        expected_labels.values()
    )


def test_merges_adjacent_diagonal_votes_and_verifies_spans(spark, tmp_path):
    words = generate_text("notice", 36).split()
    a, b, c = (" ".join(words[start : start + 12]) for start in (0, 12, 24))
    texts = [
        f"before {a} added words {b} more {c} after",
        f"{a} {generate_text(1, 30)} {b} {generate_text(2, 30)} {c}",
        f"{' '.join(words[:18])} {generate_text(3, 18)}",
    ]
    docs_df = make_corpus_df(spark, tmp_path, list(enumerate(texts)))
    result_df = find_licenses(docs_df, [Notice("own", " ".join(words))])
    (notice,) = result_df.selectExpr("doc_id", "inline(notices)").collect()
    assert notice[:4] == (0, 1, 40, "own") and 0.9 < notice.similarity < 1
