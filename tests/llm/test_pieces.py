from importlib.resources import files

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, table
from tillhouse.llm.jobs import SENTENCEPIECE_MODEL, read_tokenizer_file
from tillhouse.llm.pieces import ID_TYPE, PieceEncoder, decode, encode, round_trip

# Ligatures, combining marks, half-width kana, unusual whitespace, and invalid UTF-8 bytes.
CHARACTERS = "aBe \n\tﬁ\u0301ｶﾞ㍿¨\xa0\u200b▁🙂\0\1"
FRAGMENTS = [
    *map(str.encode, [*CHARACTERS, "the", "<s>", "ﬁx"]),
    b"\xff",
    b"\x80",
    b"\xe2\x96",
]


def field(field_number: int, payload: bytes) -> bytes:
    size = len(payload)
    header = bytearray([field_number << 3 | 2])
    while size > 127:
        header.append(size & 127 | 128)
        size >>= 7
    return bytes([*header, size]) + payload


def character_map(name: str) -> bytes:
    charsmap_path = files("sentencepiece") / "package_data" / f"{name}.bin"
    return field(3, field(2, charsmap_path.read_bytes()))


# Protobuf fields that modify a serialized model when appended to it.
SQUEEZING = field(3, b"\x20\1")
NO_PREFIX = field(3, b"\x18\0")
SUFFIX = field(2, b"\xc0\1\1")
USER_DEFINED_SYMBOL = field(1, field(1, "ﬁx".encode()) + b"\x18\4")
ACROSS_WORDS = field(1, field(1, "e▁".encode()))
UNIGRAM = field(2, b"\x18\1")
MODEL_VARIANTS = {
    "as published": lambda: b"",
    "a piece across words": lambda: ACROSS_WORDS,
    "unigram": lambda: UNIGRAM,
    "compatibility forms": lambda: character_map("nmt_nfkc")
    + SQUEEZING
    + USER_DEFINED_SYMBOL,
    "case folded": lambda: character_map("nfkc_cf") + NO_PREFIX,
    "space as suffix": lambda: character_map("nmt_nfkc") + SUFFIX,
    "squeezed suffix": lambda: character_map("nmt_nfkc") + SUFFIX + SQUEEZING,
}


@pytest.fixture(scope="module")
def model():
    return read_tokenizer_file(SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module", params=MODEL_VARIANTS)
def rivals(model, request):
    model_variant = model + MODEL_VARIANTS[request.param]()
    return PieceEncoder(model_variant), SentencePieceProcessor(
        model_proto=model_variant
    )


@settings(database=None, deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map(b"".join))
def test_ids_and_spans_match_sentencepiece(rivals, text):
    encoder, reference = rivals
    ids, bounds = encoder.encode(text, framed=False)
    assert ids.tolist() == reference.encode(text)
    spans = reference.encode(text, return_type="offset_mapping")["offsets"]
    assert list(zip(bounds.tolist(), bounds[1:].tolist())) == list(map(tuple, spans))


def test_normalization_preserves_original_spans(model):
    encoder = PieceEncoder(model + character_map("nmt_nfkc") + SQUEEZING)
    text = "  ﬁne \n day ".encode()
    _, bounds = encoder.encode(text, framed=True)
    spans = [text[start:stop].decode() for start, stop in zip(bounds, bounds[1:])]
    assert spans == ["", "ﬁne", " \n day", ""]


def test_encoding_is_unchanged_when_word_cache_is_full(model, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.pieces.REMEMBERED_WORDS", 3)
    text = f"{'long' * 50} one two   three four five one five {'long' * 50} ".encode()
    ids, _ = PieceEncoder(model).encode(text, framed=False)
    assert ids.tolist() == SentencePieceProcessor(model_proto=model).encode(text)


def test_whole_documents_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, "  A very long text, with ümlauts.\n" * 20_000]
    reference = SentencePieceProcessor(model_proto=model)
    result = collect_by_id(decode(encode(documents(spark, texts), model), model))
    assert result == collect_by_id(round_trip(documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        row = result[doc_id]
        ids = reference.encode(text or "", add_bos=True, add_eos=True)
        assert (row.n_tokens, np.frombuffer(row.ids, ID_TYPE).tolist()) == (
            len(ids),
            ids,
        )
        assert row.text == (text or "")
        assert (len(row.bounds), row.bounds[-1]) == (
            len(ids) + 1,
            len(row.text.encode()),
        )


def test_handles_duplicate_rows_nulls_and_empty_input(spark, model):
    docs = table(spark, [(None, "a"), (None, "a")], "doc_id long, text string")
    assert [row[:2] for row in encode(docs, model, framed=False).collect()] == [
        (None, 1)
    ] * 2
    null_ids_df = spark.createDataFrame([(None, "old")], "ids binary, text string")
    assert decode(null_ids_df, model).collect() == [(None, "")]
    assert decode(encode(documents(spark, []), model), model).collect() == []
