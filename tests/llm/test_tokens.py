"""Check BPE encoding, decoding and token counts against the `tokenizers` library."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from matchsieve.errors import UnusableInputError
from matchsieve.llm import pre_tokens
from matchsieve.llm.streaming_bpe import (
    ID_TYPE,
    Decoder,
    Encoder,
    decode_ids,
    encode_and_decode,
    encode_texts,
    compute_required_lookahead,
)
from matchsieve.llm.token_counts import count_tokens, find_single_token_words
from matchsieve.llm.vocabulary import Vocabulary, byte_alphabet
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents_df, prose

LONG_WORD = "".join(filter(str.isalpha, prose(2, 3000)))
LONG_TEXTS = [prose(1, 40_000), LONG_WORD, "a" * 9001, " " * 5000]
TEXTS = [*EDGE_CASE_TEXTS, *LONG_TEXTS]


def encode_with_reference(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def unpack_token_ids(buffers):
    return [np.frombuffer(buffer, ID_TYPE).tolist() for buffer in buffers]


def encode_with_vocabulary(vocabulary, texts, lookahead=None):
    encoder = Encoder(vocabulary, lookahead or compute_required_lookahead(vocabulary))
    return unpack_token_ids(encoder.encode(pa.array(texts))[0].to_pylist())


def make_small_bpe(output_dir, merges):
    tokens = [*byte_alphabet(), *dict.fromkeys(left + right for left, right in merges)]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    tokenizer.save(str(output_dir / "small.json"))
    return Vocabulary(str(output_dir / "small.json")), tokenizer


def test_encode_decode_and_count_match_reference_on_edge_case_and_long_texts(
    spark, either_bpe
):
    vocabulary, tokenizer = either_bpe
    expected = encode_with_reference(tokenizer, TEXTS)
    rows = sorted(
        encode_and_decode(make_documents_df(spark, TEXTS), vocabulary).collect()
    )
    assert unpack_token_ids(row.ids for row in rows) == expected
    assert [row.n_tokens for row in rows] == list(map(len, expected))
    assert [row.decoded for row in rows] == tokenizer.decode_batch(expected, False)

    count_rows = sorted(
        count_tokens(make_documents_df(spark, TEXTS), vocabulary, limit=2).collect()
    )
    assert [(row.n_bytes, row.n_tokens, row.over_limit) for row in count_rows] == [
        (len((text or "").encode()), len(ids), len(ids) > 2)
        for text, ids in zip(TEXTS, expected)
    ]


def test_encoding_is_independent_of_block_boundaries(either_bpe, monkeypatch):
    monkeypatch.setattr(pre_tokens, "PART_CHARS", 7)
    monkeypatch.setattr(pre_tokens, "BLOCK_BYTES", 20_000)
    rng = random.Random(0)
    fragments = [
        *"".join(EDGE_CASE_TEXTS[1:]),
        *"'' strevmld  \n",
        "<|endoftext|>",
        "'ll",
        "'re",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    code_points = [
        code_point for code_point in range(0x1F000) if not 0xD800 <= code_point < 0xE000
    ]
    texts += ["".join(map(chr, rng.choices(code_points, k=20))) for _ in range(500)]
    texts += [
        f"a{chr(code_point)}B {chr(code_point)}1"
        for code_point in [*range(0x400), *range(0x2000, 0x2070)]
    ]
    assert encode_with_vocabulary(either_bpe[0], texts) == encode_with_reference(
        either_bpe[1], texts
    )


def test_lookahead_covers_merges_that_propagate_backward_through_a_word(tmp_path):
    # Later pairs merge first, so the presence of the last letter shifts every preceding pair.
    letters = "abcdefghijklmnopqrst"
    vocabulary, tokenizer = make_small_bpe(
        tmp_path, list(zip(letters, letters[1:]))[::-1]
    )
    words = [
        "z" * offset + letters[:size] * 9 for offset in range(20) for size in (19, 20)
    ]
    assert compute_required_lookahead(vocabulary) == len(letters) - 1
    assert encode_with_vocabulary(vocabulary, words) == encode_with_reference(
        tokenizer, words
    )
    assert encode_with_vocabulary(
        vocabulary, words, lookahead=len(letters) - 4
    ) != encode_with_reference(tokenizer, words)


@pytest.mark.parametrize("seed", range(10))
def test_lookahead_is_sufficient_for_random_merge_lists(tmp_path, seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) <= 4:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary, tokenizer = make_small_bpe(tmp_path, merges)
    words = ["".join(rng.choices(tokens, k=200)) for _ in range(30)]
    assert encode_with_vocabulary(vocabulary, words) == encode_with_reference(
        tokenizer, words
    )


def test_long_word_tokens_are_emitted_from_a_bounded_window(byte_bpe):
    lookahead = compute_required_lookahead(byte_bpe[0])
    data = np.frombuffer(b"banana" * 5000, np.uint8)
    encoder = Encoder(byte_bpe[0], lookahead)
    batches = encoder.stable_tokens(data, np.array([0]), np.array([len(data)]))
    assert (
        max(np.ptp(positions) for positions, _ in batches) < 5 * lookahead < len(data)
    )


def test_single_token_words_exclude_tokens_that_do_not_encode_to_themselves(
    spark, tmp_path
):
    vocabulary, _ = make_small_bpe(tmp_path, [("b", "c"), ("a", "b"), ("ab", "c")])
    single_token_words = find_single_token_words(vocabulary).to_pylist()
    assert b"ab" in single_token_words and b"abc" not in single_token_words
    assert collect_by_doc_id(
        count_tokens(make_documents_df(spark, ["ab", "abc"]), vocabulary), "n_tokens"
    ) == [1, 2]


def test_byte_level_encoding_round_trips(spark, byte_bpe):
    decoded_df = decode_ids(
        encode_texts(make_documents_df(spark, TEXTS), byte_bpe[0]), byte_bpe[0]
    )
    assert collect_by_doc_id(decoded_df, "decoded") == [text or "" for text in TEXTS]


def test_streaming_decoder_buffers_incomplete_characters(either_bpe):
    vocabulary, tokenizer = either_bpe
    rng = random.Random(0)
    decoder = Decoder(vocabulary)
    random_sequences = [
        rng.choices([*range(256), vocabulary.size - 1, 10**6], k=30) for _ in range(50)
    ]
    for ids in [*encode_with_reference(tokenizer, EDGE_CASE_TEXTS), *random_sequences]:
        chunks = (np.array([token_id], ID_TYPE).tobytes() for token_id in ids)
        assert "".join(decoder.stream(chunks)) == tokenizer.decode(
            ids, skip_special_tokens=False
        )


def test_readable_decoding_replaces_end_of_word_markers_with_spaces(word_bpe):
    ids = np.array(
        encode_with_reference(word_bpe[1], ["Çà  Va, Zoë?"])[0], ID_TYPE
    ).tobytes()
    assert (
        "".join(Decoder(word_bpe[0], readable=True).stream([ids])) == "çà va , zoë ? "
    )


def test_rejects_incompatible_tokenizers(tmp_path):
    out_of_order_vocabulary, _ = make_small_bpe(tmp_path, [("ab", "c"), ("a", "b")])
    with pytest.raises(UnusableInputError, match="before its use"):
        compute_required_lookahead(out_of_order_vocabulary)

    config = json.loads((tmp_path / "small.json").read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(UnusableInputError, match="normaliser"):
        Vocabulary(str(tmp_path / "other.json"))
