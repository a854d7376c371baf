"""Test byte-level BPE against tiktoken and a reference encoder, and streaming against one-shot decoding."""

import hashlib
import itertools
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import byte_codec, byte_splits, queries
from marketlens.llm.transducer import END, START, Merges, Transducer, read_ranks
from marketlens.llm.utf8_stream import Utf8StreamDecoder
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
CHARACTER_CLASSES = byte_splits.character_classes()
EDGE_CASE_TEXTS = [
    "",
    " ",
    "they're 'sure' it's'll ''s I'd've 'S '",
    "a  b\t\tc \n\n d  e　　f \x1c\x85  ",
    "<|endoftext|> 12,345.6 ½ ²³ x2",
    "é é 日本語 привет 🙂🙂 � \x00",
    "=" * 999 + "a" * 777 + " " * 333,
]
EDGE_CASE_TEXT_STRATEGY = st.text(" \t\n 'strevmld1½.é日🙂", max_size=24)
EDGE_BYTES = st.sampled_from(
    b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf1\xf4\xff"
)


@pytest.fixture(
    scope="module", params=[byte_codec.DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"]
)
def ranks(request):
    return read_ranks(byte_codec.get_ranks_path(request.param))


def make_tiktoken_encoding(ranks, pattern=byte_splits.PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_encode(pre_token, ranks):
    parts = [pre_token] if pre_token in ranks else [bytes([byte]) for byte in pre_token]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(itertools.pairwise(parts))
        if a + b in ranks
    ]:
        index = min(pairs)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]


def random_vocabulary(rng):
    """Build a vocabulary by merging adjacent tokens in a random text, the only merges that training produces."""
    ranks = dict(BYTE_RANKS)
    text = bytes(rng.choices(b"aabc"[: rng.randint(3, 4)], k=200))
    for _ in range(rng.randint(1, 25)):
        token_bytes = list(ranks)
        ids = reference_bpe_encode(text, ranks)
        index = rng.randrange(len(ids) - 1)
        ranks[token_bytes[ids[index]] + token_bytes[ids[index + 1]]] = len(ranks)
    return ranks


@settings(max_examples=500, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_pre_token_offsets_match_split_pattern(texts):
    data = "".join(texts).encode()
    offsets = byte_splits.find_pre_token_offsets(pa.array(texts), CHARACTER_CLASSES)

    pre_tokens = [
        data[start:end].decode() for start, end in itertools.pairwise(offsets)
    ]
    assert pre_tokens == [
        pre_token
        for text in texts
        for pre_token in regex.findall(byte_splits.PATTERN, text)
    ]


@pytest.mark.parametrize(
    ("kind", "pattern"),
    [
        (byte_splits.LETTER, r"\p{L}"),
        (byte_splits.NUMBER, r"\p{N}"),
        (byte_splits.SPACE, r"\s"),
    ],
)
def test_character_classes_match_tiktoken(kind, pattern):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )

    matched = bytes(
        make_tiktoken_encoding(BYTE_RANKS, pattern).encode_ordinary(all_chars)
    ).decode()

    assert np.flatnonzero(CHARACTER_CLASSES == kind).tolist() == list(map(ord, matched))


@pytest.mark.parametrize("most_moves", [3, 10_000])
def test_transducer_matches_reference_bpe_despite_cache_eviction(most_moves):
    rng = random.Random(most_moves)
    for _ in range(40):
        ranks = random_vocabulary(rng) | {b"never merged": 999}
        transducer = Transducer(Merges.compile(ranks), most_moves)
        pre_tokens = [
            bytes(rng.choices(b"aabc", k=rng.randint(1, 40))) for _ in range(60)
        ]
        for pre_token in [*pre_tokens, b"a" * 37, b"never merged", b"never merged!"]:
            assert transducer.encode(pre_token) == reference_bpe_encode(
                pre_token, ranks
            )


def test_transducer_emits_tokens_with_bounded_lookahead(ranks):
    transducer = Transducer(Merges.compile(ranks))
    token_bytes = {rank: token for token, rank in ranks.items()}
    for pre_token in (
        generate_text(1, 3_000).replace(" ", "").encode(),
        b"-" * 9_000,
        b"ab" * 4_000,
    ):
        state = START
        ids = []
        buffered_bytes = 0
        max_buffered_bytes = 0
        for symbol in (*pre_token, END):
            state, emitted_ids = transducer.step(state, symbol)
            ids += emitted_ids
            buffered_bytes += 1 - sum(
                len(token_bytes[token_id]) for token_id in emitted_ids
            )
            max_buffered_bytes = max(max_buffered_bytes, buffered_bytes)
        assert ids == make_tiktoken_encoding(ranks).encode_ordinary(pre_token.decode())
        assert max_buffered_bytes <= 3 * max(map(len, ranks))


def test_compile_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="every byte"):
        Merges.compile({b"a": 0})
    with pytest.raises(ValueError, match="lookahead"):
        Merges.compile(BYTE_RANKS | {b"abc": 256, b"ab": 257})


def test_segmentation_and_full_cache_do_not_change_token_ids(ranks, monkeypatch):
    monkeypatch.setattr(byte_codec, "_REMEMBERED_BYTES", 100)
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "",
        generate_text(2, 400),
        "".join(rng.choices("  \n  'sa1.é", k=5_000)),
    ]

    ids = byte_codec.Encoder(
        Merges.compile(ranks), CHARACTER_CLASSES, segment_bytes=7
    ).encode(pa.array(texts))

    assert ids.to_pylist() == make_tiktoken_encoding(ranks).encode_ordinary_batch(texts)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(EDGE_BYTES, max_size=5)))
def test_streaming_decode_matches_one_shot_decode_for_any_chunking(chunks):
    decoder = Utf8StreamDecoder()

    text = "".join(decoder.feed(bytes(chunk)) for chunk in chunks) + decoder.close()

    assert text == bytes(itertools.chain(*chunks)).decode(errors="replace")


def test_stream_decoder_emits_each_character_once_complete(ranks):
    decoder = byte_codec.StreamDecoder(byte_codec.build_token_bytes_table(ranks))

    outputs = [decoder.feed([ranks[bytes([byte])]]) for byte in "a🙂é".encode()]

    assert outputs == ["a", "", "", "", "🙂", "", "é"] and decoder.close() == ""


def test_edge_case_rows_match_tiktoken_and_round_trip(spark):
    path = byte_codec.get_ranks_path()
    texts = [*EDGE_CASE_TEXTS, None, generate_text(3, 500) * 1_000]
    extra_df = spark.createDataFrame(
        [(2, texts[2], None, None), (None, "no id", None, None)], DOCUMENT_SCHEMA
    )
    df = with_conflicting_columns(
        documents(spark, texts).union(extra_df).coalesce(2)
    ).withColumnRenamed("lang", "ids")
    input_rows = collect_sorted_tuples(df, "doc_id", "text")
    encoding = make_tiktoken_encoding(read_ranks(path))

    encoded_df = byte_codec.encode(df, path)

    assert collect_sorted_tuples(encoded_df) == [
        (doc_id, encoding.encode_ordinary(text or "")) for doc_id, text in input_rows
    ]
    assert collect_sorted_tuples(byte_codec.decode(encoded_df, path)) == [
        (doc_id, text or "") for doc_id, text in input_rows
    ]
    assert byte_codec.decode(byte_codec.encode(df.limit(0), path), path).collect() == []


def test_invalid_token_sequences_decode_to_replacement_characters(spark):
    ranks = read_ranks(byte_codec.get_ranks_path())
    a_id, lead_byte_id = ranks[b"a"], ranks[b"\xc3"]
    id_lists = [
        None,
        [],
        [a_id, None, a_id],
        [-1, len(ranks), 2**31 - 1],
        [a_id, lead_byte_id],
        [lead_byte_id, a_id],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    ).coalesce(1)

    texts = [
        text
        for _, text in collect_sorted_tuples(
            byte_codec.decode(encoded_df, byte_codec.get_ranks_path())
        )
    ]

    assert texts == ["", "", "a�a", "�" * 3, "a�", "�a"]


def test_sample_document_digests_match_tiktoken(spark, sample_capture):
    encoding = make_tiktoken_encoding(read_ranks(byte_codec.get_ranks_path()))
    expected = []
    for doc_id, text in collect_sorted_tuples(
        queries.read(spark, sample_capture, "documents"), "doc_id", "text"
    ):
        ids = encoding.encode_ordinary(text or "")
        contents = (struct.pack(f"<{len(ids)}I", *ids), encoding.decode_bytes(ids))
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )

    assert (
        collect_sorted_tuples(queries.byte_level_round_trips(spark, sample_capture))
        == expected
    )
