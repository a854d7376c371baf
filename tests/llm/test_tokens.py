"""Check token counts and encodings against SentencePiece and a reference BPE-dropout implementation."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from marketlens.llm import piece_codec, queries, token_counts
from marketlens.llm.pieces import PieceModel, model_path
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces  ",
    "\n\ttabs\r\n",
    "<s>special</s> <unk> <0x41>",
    "\0 😀 𠀀 �",
    "日本語のテキスト" * 40,
    " " * 300 + "x",
    "ab" * 5_000,
    generate_text(0, 400_000),
]
CHARACTERS = st.sampled_from("  \n\raeinst.)é😀") | st.characters(codec="utf-8")
TEXTS = st.lists(st.text(CHARACTERS, max_size=90), max_size=5)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=model_path())


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(model_path())


@pytest.fixture(scope="module")
def kernels(model):
    return (
        token_counts.TokenCounter(model),
        piece_codec.Encoder(model, 0),
        piece_codec.Encoder(model, 0.3),
    )


def encode_texts(encoder, texts, key=0):
    return encoder.encode(
        pa.array(texts, pa.string()), np.full(len(texts), key, np.uint64)
    )


@settings(max_examples=80, deadline=None)
@given(texts=TEXTS)
def test_counts_and_encodings_match_sentencepiece(library, kernels, texts):
    counter, encoder, _ = kernels
    texts = [text.replace("▁", "") for text in texts] + ["x"]
    expected = library.encode(texts)

    assert counter.count(pa.array(texts)).to_pylist() == [len(ids) for ids in expected]
    assert encode_texts(encoder, texts).to_pylist() == expected


def test_single_token_fast_path_applies_only_to_reachable_tokens(tmp_path):
    proto = sentencepiece_model_pb2.ModelProto.FromString(
        PieceModel.load(model_path()).without_prefix
    )
    proto.normalizer_spec.add_dummy_prefix = True
    # No merge can produce this synthetic piece, since its parts are not in the vocabulary.
    proto.pieces.add(piece="▁qzqzqz", score=-1e6)
    (path := tmp_path / "small.model").write_bytes(proto.SerializeToString())
    modified_model = PieceModel.load(str(path))

    assert (
        " qzqzqz" in modified_model.pieces
        and " qzqzqz" not in token_counts.find_reachable_tokens(modified_model)
    )
    expected = len(SentencePieceProcessor(model_file=str(path)).encode("qzqzqz"))
    assert token_counts.TokenCounter(modified_model).count(
        pa.array(["qzqzqz"])
    ).to_pylist() == [expected]

    proto.pieces.add(piece="of▁the", score=-1e6)
    path.write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="no space after the start"):
        PieceModel.load(str(path))


def test_count_tokens_handles_edge_case_rows(spark, library):
    texts = [*EDGE_CASE_TEXTS, "a▁b ▁"]
    null_and_duplicate_ids_df = spark.createDataFrame(
        [(None, "x", None, None), (2, " ", None, None)], DOCUMENT_SCHEMA
    )
    docs_df = documents(spark, texts).union(null_and_duplicate_ids_df)
    sizes = [
        (len((text or "").encode()), len(library.encode(text or "")))
        for text in ["x", *texts]
    ]
    expected = [
        (n, size, count, count > 4096)
        for n, (size, count) in zip([None, *range(len(texts))], sizes)
    ]

    assert collect_sorted_tuples(
        token_counts.count_tokens(with_conflicting_columns(docs_df), model_path())
    ) == [*expected[:4], *expected[3:]]
    assert token_counts.count_tokens(docs_df.limit(0), model_path()).collect() == []


def test_sample_document_token_counts_match_sentencepiece(
    spark, sample_capture, library
):
    texts = collect_sorted_tuples(
        queries.read(spark, sample_capture, "documents"), "doc_id", "text"
    )

    counts = collect_sorted_tuples(
        queries.document_token_counts(spark, sample_capture), "doc_id", "n_tokens"
    )

    assert counts == [(doc_id, len(library.encode(text))) for doc_id, text in texts]


def reference_bpe_dropout(model, encoder, word, key):
    """Encode a word by repeatedly applying the highest-scoring merge that dropout has not skipped."""
    symbols, skipped = list(enumerate(word)), set()
    word_key = piece_codec.splitmix64(np.array([key], np.uint64))
    while True:
        pairs = [
            (pos, a + b, n)
            for n, ((pos, a), (_, b)) in enumerate(zip(symbols, symbols[1:]))
        ]
        candidates = [
            (-model.scores[model.pieces[p]], pos, p, n)
            for pos, p, n in pairs
            if p in model.pieces
        ]
        if not (
            candidates := [
                candidate for candidate in candidates if candidate[1:3] not in skipped
            ]
        ):
            return [model.pieces[piece] for _, piece in symbols]
        _, pos, piece, n = min(candidates)
        if encoder._skipped(word_key, np.array([pos]), np.array([model.pieces[piece]])):
            skipped.add((pos, piece))
        else:
            symbols[n : n + 2] = [(pos, piece)]


@pytest.mark.parametrize(
    "word", ["internationalization", "     aaaaaaa", "thereinthe" * 12]
)
def test_dropout_matches_reference_for_short_and_long_words(model, kernels, word):
    dropout_encoder = kernels[2]

    actual = [
        encode_texts(dropout_encoder, [word], key)[0].as_py() for key in range(25)
    ]

    assert actual == [
        reference_bpe_dropout(model, dropout_encoder, f" {word}", key)
        for key in range(25)
    ]
    assert len(set(map(tuple, actual))) > 5


@pytest.mark.parametrize("segment_bytes", [1, 7, 100])
def test_dropout_encoding_is_independent_of_segment_size(model, kernels, segment_bytes):
    texts = [
        "",
        generate_text(1, 40),
        "",
        "é😀 naïve   wörds  " * 4,
        " " * 30,
        "unbroken" * 20,
        "",
    ]
    segmented_encoder = piece_codec.Encoder(model, 0.3, segment_bytes)

    assert encode_texts(segmented_encoder, texts, 2**64 - 1) == encode_texts(
        kernels[2], texts, 2**64 - 1
    )
    assert encode_texts(segmented_encoder, ["", ""]).to_pylist() == [[], []]


def test_sample_documents_round_trip_and_use_more_tokens_with_dropout(
    spark, sample_capture, library
):
    texts = [
        text
        for _, text in collect_sorted_tuples(
            queries.read(spark, sample_capture, "documents"), "doc_id", "text"
        )
    ]

    ids = [
        ids
        for _, ids in collect_sorted_tuples(
            queries.bpe_dropout_encodings(spark, sample_capture), "doc_id", "ids"
        )
    ]

    assert library.decode(ids) == texts and sum(map(len, ids)) > sum(
        map(len, library.encode(texts))
    )


def test_dropout_is_seed_dependent_deterministic_and_lossless(spark, library):
    texts = [*EDGE_CASE_TEXTS, "a▁b ▁"]
    docs_df = with_conflicting_columns(documents(spark, texts))

    def encode(df, **kwargs):
        return piece_codec.encode(df, model_path(), **kwargs)

    encoded_df = encode(docs_df, seed=1).cache()
    ids = [row[1] for row in collect_sorted_tuples(encoded_df, "doc_id", "ids")]
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) for row in encoded_df.collect()
    )
    assert library.decode(ids[2:]) == texts[2:]
    assert collect_sorted_tuples(piece_codec.decode(encoded_df, model_path())) == [
        (n, text or "") for n, text in enumerate(texts)
    ]
    assert len(library.encode(texts[-2])) < len(ids[-2]) < len(texts[-2])
    reencoded_df = encode(
        docs_df.filter("doc_id = 9").union(docs_df.filter("doc_id = 9")).repartition(2),
        seed=1,
    )
    assert [row.ids for row in reencoded_df.collect()] == [ids[9]] * 2
    assert encode(docs_df.filter("doc_id = 9"), seed=2).first().ids != ids[9]
    assert (
        encode(
            spark.createDataFrame([(None, "the", None, None)], DOCUMENT_SCHEMA),
            dropout=1.0,
        )
        .first()
        .n_tokens
        == 4
    )
    assert encode(docs_df.limit(0)).collect() == []
    encoded_df.unpersist()


def test_decode_handles_non_text_ids_and_invalid_utf8(spark, model):
    word_id = model.pieces[" the"]
    lead_byte_id = model.byte_ids[0xC3]
    rows = [
        (0, None),
        (1, []),
        (2, [1, None, word_id, -7, 10**6, 2]),
        (None, [word_id, lead_byte_id]),
    ]

    decoded_df = piece_codec.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model_path()
    )

    assert collect_sorted_tuples(decoded_df) == [
        (None, "the�"),
        (0, ""),
        (1, ""),
        (2, "the"),
    ]
