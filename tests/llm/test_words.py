"""Test word hashing and cached token IDs against reference implementations."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from bayledger.llm.piece_cache import PieceCache
from bayledger.llm.tokens import Encoder, get_tokenizer_path
from bayledger.llm.words import tokenize_normalized, grams, hash_whitespace_tokens

CHARACTERS = "abAB1.,!'é×世😀Σß \n\t\r\x00\x1c\x85\xa0\u2003\u3000\u0301"
TEXT_FRAGMENTS = [*CHARACTERS, "'s", "  ", "<|endoftext|>"]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(TEXTS_STRATEGY)
def test_whitespace_token_hashes_match_iff_tokens_match(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower()) for text in texts
    ]
    hashes, counts = hash_whitespace_tokens(pa.array(["skipped", *texts])[1:])
    assert counts.tolist() == list(map(len, expected))
    pairs = set(zip((word for text in expected for word in text), hashes))
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


def test_thue_morse_word_and_complement_do_not_collide():
    words = [
        "".join(pair[i.bit_count() % 2] for i in range(1024)) for pair in ("ab", "ba")
    ]
    assert len(set(hash_whitespace_tokens(pa.array(words))[0])) == 2


def test_normalized_tokens_ignore_case_and_punctuation():
    words = tokenize_normalized(
        pa.array(["Straße, ÉTÉ! 世界", "", "STRASSE été\n世 界...", "strand"])
    )
    assert words.counts.tolist() == [4, 0, 4, 1]
    assert (words.hashes()[:4] == words.hashes()[4:8]).all()
    assert words.hashes(4)[0] == words.hashes(4)[-1] != words.hashes(5)[0]
    assert len(set(tokenize_normalized(pa.array(["cake bakery"])).hashes(4))) == 2


def test_ngrams_are_order_sensitive_and_respect_text_boundaries():
    words = tokenize_normalized(pa.array(["a b c", "b", "b a b x c"]))
    bigrams, counts = grams(words.hashes(), words.counts, (0, 1))
    assert counts.tolist() == [2, 0, 4]
    assert bigrams[0] == bigrams[3] != bigrams[2]
    assert bigrams[1] not in grams(words.hashes(), words.counts, (0, 2))[0]


@pytest.fixture(
    scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json", "prefixed"]
)
def tokenizers(request, tmp_path_factory) -> tuple[Encoder, Tokenizer]:
    path = get_tokenizer_path(request.param)
    if request.param == "prefixed":
        # This tokenizer prepends a marker to each input, so pieces can't be encoded separately.
        prefixed = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
        prefixed.normalizer = normalizers.Prepend("_")
        prefixed.save(
            path := str(tmp_path_factory.mktemp("tokenizer") / "prefixed.json")
        )
    return Encoder(path, end_id=1), Tokenizer.from_file(path)


@deterministic_settings
@given(texts=TEXTS_STRATEGY)
def test_cached_ids_match_reference_tokenizer(tokenizers, texts):
    encoder, reference = tokenizers
    ids, counts = encoder.encode(pa.array(texts))
    actual = [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == [
        [*reference.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_text_splitting_is_enabled_for_word_boundary_tokenizers(name):
    assert Encoder(get_tokenizer_path(name), end_id=1)._may_cut


@pytest.mark.parametrize(
    ("step", "value"),
    [
        ("normalizer", normalizers.Replace("car park", "garage")),
        (
            "pre_tokenizer",
            pre_tokenizers.Sequence(
                [
                    pre_tokenizers.Split("car park", "removed"),
                    pre_tokenizers.ByteLevel(add_prefix_space=False),
                ]
            ),
        ),
    ],
)
def test_tokenizer_with_multiword_rules_encodes_unsplit_text(tmp_path, step, value):
    reference = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    text = "a car park here"
    setattr(reference, step, value)
    reference.save(path := str(tmp_path / "tokenizer.json"))
    ids, _ = Encoder(path, end_id=1).encode(pa.array([text]))
    assert ids.tolist() == [*reference.encode(text, add_special_tokens=False).ids, 1]


def test_cache_handles_overflow_and_encodes_each_piece_once_within_capacity():
    rng = np.random.default_rng(0)
    pieces = ["x" * rng.integers(20) + "\x00" * rng.integers(1, 4) for _ in range(3000)]
    offsets = np.cumsum([0, *map(len, pieces)])
    cache_misses = []

    def encode(texts: list[str]) -> list[list[int]]:
        cache_misses.extend(texts)
        return [list(text.encode()) for text in texts]

    for slot_bits in (6, 12):
        cache_misses.clear()
        cache = PieceCache(np.dtype("u1"), slot_bits)
        ids, counts = cache.ids_of("".join(pieces).encode(), offsets, encode)
        assert ids.tobytes().decode() == "".join(pieces)
        assert counts.tolist() == list(map(len, pieces))
    assert sorted(cache_misses) == sorted(set(pieces))
