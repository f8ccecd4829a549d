import hashlib
import re
import struct

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecraft.llm import jobs, piece_encoding
from tablecraft.llm.piece_encoding import PieceModel, decode, encode
from tests.llm.support import (
    documents,
    make_documents_df,
    random_words,
    run_sql,
    text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import (
    assert_rows,
    collect_with_shuffle_loss,
    make_df,
    get_physical_plan,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  ",
    "a ",
    " a",
    "a  b",
    "a\n b\t",
    "▁a ▁ b▁",
    "<s> <unk>",
    "\x00😀 漢字",
    " " * 40 + "the",
]


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(
        st.lists(
            st.sampled_from([" ", "▁", "\n", "the", "ing", "é", "😀", "12"]) | st.text()
        ).map("".join)
    )
)
def test_chunked_encoding_matches_full_text_encoding(piece_model, library, texts):
    chunks, offsets = piece_model.chunks([doc_text.encode() for doc_text in texts])
    ids = piece_model.segment(chunks).to_pylist()
    for doc_text, start, end in zip(texts, offsets, offsets[1:]):
        assert np.frombuffer(
            b"".join(ids[start:end]), piece_model.id_type
        ).tolist() == library.encode(doc_text)


def test_encode_and_decode_match_sentencepiece_on_edge_cases(
    spark, piece_model, library, many_blocks, monkeypatch
):
    monkeypatch.setattr(piece_encoding, "_SAMPLES_PER_RANGE", 4)
    monkeypatch.setattr(piece_encoding, "MAX_RANGES", 3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(text(random_words(seed, 20, vocabulary=500)) for seed in range(200)),
    ]
    encoded = encode(documents(spark, texts), piece_model)
    expected = [
        (doc_id, ids, library.decode(ids))
        for doc_id, ids in enumerate(
            library.encode([doc_text or "" for doc_text in texts])
        )
    ]
    assert piece_model.separable
    assert_rows(encoded.select("*", decode("ids", piece_model)), expected)
    assert_rows(
        collect_with_shuffle_loss(encoded, after_rows=5), [row[:2] for row in expected]
    )


def test_only_chunks_and_token_ids_are_shuffled(spark, piece_model):
    plan = get_physical_plan(encode(documents(spark, ["a b"]), piece_model))
    assert (
        re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["block", "shard"]
        and "Bucketed: true" in plan
    )


def test_encodes_long_text_and_long_word_without_truncation(
    spark, piece_model, library
):
    texts = [text(random_words(1, 200_000, vocabulary=5000)), "ab" * 50_000]
    actual = dict(encode(documents(spark, texts), piece_model).collect())
    assert actual == dict(enumerate(library.encode(texts)))


def test_preserves_null_keys_duplicate_rows_and_extra_columns(
    spark, piece_model, library
):
    rows = [(1, "same"), (1, "same"), (None, "other"), (1, None)]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "0 AS IDs"
    )
    encoded = check_and_drop_conflicting_columns(encode(docs, piece_model))
    assert encoded.columns == ["doc_id", "ids"]
    assert_rows(
        encoded, [(doc_id, library.encode(doc_text or "")) for doc_id, doc_text in rows]
    )


def test_encode_and_decode_handle_empty_and_null_input(spark, piece_model):
    assert encode(documents(spark, []), piece_model).collect() == []
    assert_rows(encode(documents(spark, [None, ""]), piece_model), [(0, []), (1, [])])
    assert_rows(
        make_df(spark, [(None,), ([],)], "ids array<int>").select(
            decode("ids", piece_model)
        ),
        [(None,), ("",)],
    )


def test_model_with_multiword_pieces_encodes_without_chunking(
    spark, piece_model, tmp_path
):
    # Append a synthetic piece to the serialized model in protobuf wire format.
    piece = "▁of▁the".encode()
    entry = b"\n" + bytes([len(piece)]) + piece + b"\x15" + struct.pack("<f", -1.0)
    (tmp_path / "crossing.model").write_bytes(
        piece_model.serialized + b"\n" + bytes([len(entry)]) + entry
    )
    model = PieceModel.load(str(tmp_path / "crossing.model"))
    texts = ["end of the day", *EDGE_CASE_TEXTS[1:]]
    expected = model.processor().encode(texts)
    assert not model.separable and len(expected[0]) == 3
    assert_rows(encode(documents(spark, texts), model), enumerate(expected))


def test_job_digests_match_sentencepiece(spark, sample_dir, library):
    def build_expected_row(doc_id, ids):
        hash_inputs = (",".join(map(str, ids)), library.decode(ids))
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    _, rows = run_sql(sample_dir, "SELECT doc_id, coalesce(text, '') FROM documents")
    assert_rows(
        jobs.piece_round_trip(spark, sample_dir),
        [
            build_expected_row(doc_id, library.encode(doc_text))
            for doc_id, doc_text in rows
        ],
    )
