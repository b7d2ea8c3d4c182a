"""Test tokenization with chunk reuse against full-text encoding by the tokenizers library."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from crewload.llm import bpe, plans
from crewload.llm.bpe import Codec
from crewload.llm.tokenization import decode_documents, encode_documents
from tests.helpers import tuples
from tests.llm.corpus import (
    sha256_hex,
    edited,
    make_corpus_df,
    sort_rows,
    generate_text,
    with_edge_cases,
    write_corpus,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\x1c",
    "'s",
    "'",
    "e",
    "\u0301",
    "Σ",
    "1",
    "!",
    "the",
    "語",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|",
    "😀",
    "\u1100",
    "\u1161",
    "international",
    *"Éİß,.",
]
PASSAGE = generate_text("passage", 1500)
TEXTS = [
    *(f"{generate_text(n, 7 * n)} {edited(PASSAGE, n, n)}" for n in range(4)),
    *(f"{n} {' '.join(EDGE_CASE_FRAGMENTS * 200)}" for n in range(2)),
    *(f"{n}{generate_text('no spaces', 2000).replace(' ', '')}" for n in range(2)),
    *(unit * 5000 for unit in ("no ", "it's ", "語  ")),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_digests_match_full_text_tokenization(spark, tmp_path, sample_texts):
    rows = with_edge_cases(TEXTS + sample_texts)
    expected = []
    tokenizer = Tokenizer.from_file(plans.get_default_tokenizer())
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(decoded))
        )
    actual = tuples(plans.bpe_round_trip(spark, write_corpus(tmp_path, documents=rows)))
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    reused = {row[0]: row[4] for row in actual}
    assert reused[101] > len(PASSAGE) / 2 and reused[7] == 0
    assert reused[108] > len(TEXTS[8]) / 2


def test_byte_level_bpe_round_trips_with_small_chunks(spark, tmp_path):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = with_edge_cases(TEXTS)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoded = encode_documents(
        make_corpus_df(spark, tmp_path, rows), tokenizer_path, window=160
    )
    expected = ((doc_id, tokenizer.encode(text or "").ids) for doc_id, text in rows)
    assert tuples(encoded, "doc_id", "ids") == sort_rows(expected)
    assert tuples(decode_documents(encoded, tokenizer_path)) == sort_rows(
        (n, t or "") for n, t in rows
    )


def test_append_matches_full_text_encoding_at_any_boundary(tokenizer_file):
    codec = Codec(Path(tokenizer_file).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(tokenizer_file)

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=2, max_size=40).map(
            "".join
        ),
        st.data(),
    )
    def check(text, data):
        boundary = data.draw(st.integers(1, len(text) - 1))
        ids = bytearray(codec.encode(text[:boundary]))
        codec.append(ids, codec.encode(text[boundary:]), text, boundary, len(text))
        assert memoryview(ids).cast("i").tolist() == tokenizer.encode(text).ids

    check()


def test_reuses_cached_words_around_line_breaks(monkeypatch):
    codec = Codec(Path(plans.get_default_tokenizer()).read_text(encoding="utf-8"))
    single_line_ids = codec.encode("One line.  Another line.")
    monkeypatch.delattr(bpe, "_encode_whole")
    assert codec.encode("One line.\n\nAnother\nline.") == single_line_ids


def test_rejects_tokenizer_that_merges_across_words():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    with pytest.raises(ValueError, match="independently"):
        Codec(tokenizer.to_str())
