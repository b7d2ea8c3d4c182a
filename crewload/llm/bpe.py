"""A BPE tokenizer with a per-word cache and support for merging separately encoded segments."""

import re
from array import array
from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# No token spans both a word and the space after it, so the two sides encode independently.
WORD_BREAK = re.compile(r" (?<=\S )")

_PROBE_TEXT = "It's the end of the day,  isn't it?\n In the U.S. 3 000 naïve (new) ideas ran out. "
_MAX_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 150
_INITIAL_SEARCH_WINDOW = 16
_LATIN_LETTERS = [chr(code) for code in range(0x250) if chr(code).isalpha()]
_TRAILING_PUNCTUATION = ",.;:!?"


def _encode_whole(tokenizer: Tokenizer, text: str) -> bytes:
    return array("i", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    normalizer = tokenizer.normalizer
    splitter = tokenizer.pre_tokenizer
    text = text if normalizer is None else normalizer.normalize_str(text)
    return (
        [text]
        if splitter is None
        else [piece for piece, _ in splitter.pre_tokenize_str(text)]
    )


def _drops_blanks(tokenizer: Tokenizer) -> bool:
    """Return whether spaces and newlines only separate words and are not encoded in the ids."""
    added_text = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return _pre_tokenize(tokenizer, " a\nb  ,\n\n. ") == [*"ab,."] and not re.search(
        "[ \n]", added_text
    )


def _build_word_encoder(tokenizer: Tokenizer) -> Callable[[str], bytes]:
    """Build a function that encodes a word with a leading space, with a fast path for Latin words.

    Normalization and pre-tokenization dominate the library's runtime, but for Latin words they only
    map characters and split off trailing punctuation. The fast path replaces them with lookup
    tables, built by probing the tokenizer once per character.
    """
    prefix = "".join(_pre_tokenize(tokenizer, " a")).removesuffix("a")
    char_map = {}
    for letter in _LATIN_LETTERS:
        first, *rest = _pre_tokenize(tokenizer, f" a{letter}a")
        if not rest and (match := re.fullmatch(f"{re.escape(prefix)}a(.+)a", first)):
            char_map[ord(letter)] = match[1]
    punctuation_ids = {
        suffix: _encode_whole(tokenizer, suffix)
        for suffix in ("", *_TRAILING_PUNCTUATION)
        if _pre_tokenize(tokenizer, f" a{suffix}")
        == [f"{prefix}a", *_pre_tokenize(tokenizer, suffix)]
    }
    supported_chars = {" ", *punctuation_ids, *map(chr, char_map)}
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not char_map or any(
        supported_chars.issuperset(token.content) for token in added_tokens
    ):
        return lambda word: _encode_whole(tokenizer, f" {word}")
    stem_pattern = re.compile(f"[{''.join(map(chr, char_map))}]+")
    tokenize = tokenizer.model.tokenize

    def encode(word: str) -> bytes:
        stem = stem_pattern.match(word)
        if not stem or (suffix_ids := punctuation_ids.get(word[stem.end() :])) is None:
            return _encode_whole(tokenizer, f" {word}")
        tokens = tokenize(prefix + stem[0].translate(char_map))
        return array("i", [token.id for token in tokens]).tobytes() + suffix_ids

    return encode


class _EncodingCache(dict):
    """A per-word cache of ``encode`` results, cleared entirely when it exceeds the memory limit."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode, self._held = encode, 0

    def __missing__(self, word: str) -> bytes:
        if self._held > _MAX_CACHE_BYTES:
            self.clear()
            self._held = 0
        ids = self[word] = self._encode(word)
        self._held += _CACHE_ENTRY_BYTES + len(word) + len(ids)
        return ids


class Codec:
    """Encodes text as packed 32-bit ids, matching the ``tokenizers`` output for the full text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ids = _EncodingCache(
            _build_word_encoder(self._tokenizer)
        ).__getitem__
        self._drops_blanks = _drops_blanks(self._tokenizer)
        if self.encode(_PROBE_TEXT) != _encode_whole(self._tokenizer, _PROBE_TEXT):
            raise ValueError(
                "the tokenizer does not encode the words of a text independently"
            )

    def encode(self, text: str) -> bytes:
        """Return the packed token ids of ``text``."""
        if self._drops_blanks:
            return b"".join(map(self._word_ids, text.replace("\n", " ").split(" ")))
        first, *words = WORD_BREAK.split(text)
        return _encode_whole(self._tokenizer, first) + b"".join(
            map(self._word_ids, words)
        )

    def append(
        self, ids: bytearray, next_ids: bytes, text: str, boundary: int, end: int
    ) -> None:
        """Append ``next_ids`` to ``ids`` in place, re-encoding the text around the boundary.

        ``ids`` encodes ``text[:boundary]`` and ``next_ids`` encodes ``text[boundary:end]``. The
        re-encoded window grows until it ends at word breaks and the encodings of its two halves
        exactly match the ids being replaced.
        """
        window = _INITIAL_SEARCH_WINDOW
        while True:
            left = WORD_BREAK.search(text, max(boundary - window, 0), boundary)
            right = WORD_BREAK.search(text, boundary + window // 2, end)
            start = left.start() if left else 0
            stop = right.start() if right else end
            if window >= boundary:
                start = 0
            if left or window >= boundary:
                left_ids = self.encode(text[start:boundary])
                right_ids = self.encode(text[boundary:stop])
                if ids.endswith(left_ids) and next_ids.startswith(right_ids):
                    ids[len(ids) - len(left_ids) :] = self.encode(text[start:stop])
                    ids += next_ids[len(right_ids) :]
                    return
                if (start, stop) == (0, end):
                    raise ValueError("the ids to be joined do not belong to the text")
            window *= 2

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        return pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, including special tokens."""
        if self._tokenizer.decoder is not None:
            texts = self._tokenizer.decode_batch(
                ids.to_pylist(), skip_special_tokens=False
            )
            return pa.array(texts, pa.string())
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        tokens = pa.ListArray.from_arrays(offsets, self._tokens.take(ids.flatten()))
        return pc.binary_join(tokens, " ")
