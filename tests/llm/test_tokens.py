import base64
import random
import weakref

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyflow.llm.byte_bpe import ByteBpe, decode_documents, encode_documents
from tallyflow.llm.pretokens import SPLIT_PATTERN
from tallyflow.llm.queries import BYTE_RANKS, WORD_TOKENIZER
from tallyflow.llm.token_files import (
    WORD_PUNCTUATION_PATTERN,
    TextEncoder,
    read_token_files,
    write_token_files,
)
from tallyflow.llm.vocabulary import BoundedCache, tokenizer_file
from tests.llm.corpus import canonical_order, random_text, table, with_edge_case_rows

TOKENIZER_EDGE_CASES = [
    "It's  ΟΔΟΣ İ é ́x",
    "<|endoftext|> <unk> ▁",
    "a\x1cb\x85c d  \n\n e ",
    "x" * 5_000,
    "1234567",
]
TOKENIZER_EDGE_CASES.append(
    " ".join(f"a{chr(code)}. {chr(code)}b" for code in range(0x180))
)
TEXTS = st.text(
    st.one_of(st.sampled_from(" \n\t'stdlJS.,!"), st.characters(max_codepoint=0x7FF)),
    max_size=60,
)


@pytest.fixture(scope="module")
def rows():
    return with_edge_case_rows(
        [
            *enumerate(TOKENIZER_EDGE_CASES),
            (-3, random_text(random.Random(6), 30_000)),
            (77, "last"),
        ]
    )


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_rank_file(tokenizer_file(BYTE_RANKS))


@pytest.fixture(scope="module")
def library_bpe():
    lines = map(bytes.split, tokenizer_file(BYTE_RANKS).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=500)
@given(text=TEXTS)
def test_text_encoding_matches_tiktoken_and_round_trips(bpe, library_bpe, text):
    ids = bpe.encode(pa.array([text]))
    assert ids.to_pylist() == [library_bpe.encode_ordinary(text)]
    assert bpe.decode(ids).to_pylist() == [text.encode()]


def test_character_classes_match_tiktoken(bpe, library_bpe):
    # Whether a contraction is split off depends on the class of the preceding character.
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    texts = [
        "'s ".join(characters[start : start + 256]) + "'s"
        for start in range(0, len(characters), 256)
    ]
    encoded = bpe.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, encoded)
        if ids != library_bpe.encode_ordinary(text)
    ] == []


def test_document_encoding_matches_tiktoken_and_round_trips(
    spark, rows, bpe, library_bpe
):
    actual = decode_documents(encode_documents(table(spark, rows), bpe), bpe).collect()
    assert canonical_order((row.doc_id, row.text) for row in actual) == canonical_order(
        rows
    )
    for row in actual:
        assert row.token_ids == library_bpe.encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            (row.text or "").encode(),
        )
    assert encode_documents(table(spark, []), bpe, decode=True).collect() == []


def test_supports_rank_gaps_and_tokens_unreachable_by_merges():
    bpe = ByteBpe(
        {bytes([byte]): byte for byte in range(256)} | {b"aa": 300, b"xyz": 400}
    )
    assert bpe.encode(pa.array(["aaa", "xyz", "xyzx"])).to_pylist() == [
        [300, 97],
        [400],
        list(b"xyzx"),
    ]
    with pytest.raises(IndexError):
        bpe.decode(pa.array([[299]]))


@pytest.fixture(scope="module")
def encoders():
    path = tokenizer_file(WORD_TOKENIZER)
    return TextEncoder(path, 2), TextEncoder(
        path, 2, by_word=True, plain_word=WORD_PUNCTUATION_PATTERN
    )


@settings(deadline=None, max_examples=500)
@given(text=st.one_of(TEXTS, st.text("abSTÀßé×ÿ' .,;:!?1")))
def test_per_word_fast_path_matches_full_text_encoding(encoders, text):
    full_text_ids, per_word_ids = (
        encoder.encode(pa.array([text]))[0].tolist() for encoder in encoders
    )
    assert per_word_ids == full_text_ids


def test_cache_stays_within_capacity():
    cache = BoundedCache(str.upper, capacity=8)
    assert [cache["x" * size] for size in range(200)] == [
        "X" * size for size in range(200)
    ]
    assert len(cache) <= 8


def test_cache_does_not_keep_tokenizer_alive():
    bpe = ByteBpe({bytes([byte]): byte for byte in range(256)})
    bpe.encode(pa.array(["some words"]))
    bpe_ref = weakref.ref(bpe)
    del bpe
    assert bpe_ref() is None


@pytest.mark.parametrize(
    "by_word, end_id, dtype", [(True, 2, "<u2"), (False, 70_000, "<u4")]
)
def test_token_files_contain_all_documents_in_order(
    spark, as_if_large, tmp_path, rows, by_word, end_id, dtype
):
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    output_dir = tmp_path / "token files"
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    write_token_files(
        table(spark, rows),
        str(output_dir),
        TextEncoder(tokenizer_path, end_id, by_word),
    )

    stored = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]
    assert canonical_order(
        (row.doc_id, row.token_ids) for row in stored
    ) == canonical_order(expected)
    assert [row.doc_id for row in stored] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in stored[1:]] == np.cumsum(
        [row.n_tokens for row in stored[:-1]]
    ).tolist()

    memmaps = [
        np.memmap(part, dtype, "r") for part in sorted(output_dir.glob("part-*.tokens"))
    ]
    assert len(memmaps) > 1
    assert np.concatenate(memmaps).tolist() == [
        token for row in stored for token in row.token_ids
    ]


def test_empty_input_writes_readable_output_and_rejects_overwrite(spark, tmp_path):
    encoder = TextEncoder(tokenizer_file(WORD_TOKENIZER), 2)
    write_token_files(table(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, []), str(tmp_path), encoder)
