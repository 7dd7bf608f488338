"""SentencePiece encoding and decoding, with token offsets into the original text.

Text is normalized locally to record the source offset of every byte. The sentencepiece library
only tokenizes the normalized text, and token boundaries are mapped back through that alignment.

If no piece of a BPE model can cross a word boundary, the normalized text is tokenized word by word
with a per-task cache. This produces the same token ids at lower cost.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import (
    Columns,
    sizes_to_offsets,
    list_array,
    map_batches,
    text_slices,
)
from tillhouse.llm.normalizer import CharacterMap, Normalizer

ID_TYPE = np.dtype("<u4")
ENCODED_SCHEMA = "n_tokens long, ids binary, bounds array<int>"

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECE, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_TYPE = 3
_USER_DEFINED = 4
_UNUSED = 5
_MODEL_TYPE, _BPE, _SPACE_AS_SUFFIX = 3, 2, 24
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5

# A serialized normalizer spec with no character map and all three flags disabled.
_NO_NORMALIZATION = bytes.fromhex("1a06 1800 2000 2800")

# Matches a word in normalized text, including its leading spaces.
_WORD = re.compile("▁*[^▁]+|▁+")

# Per-task word cache limits: about 50 MB for typical words and 200 MB in the worst case.
REMEMBERED_WORDS = 300_000
MAX_CACHED_WORD_CHARS = 24


class _WordCache(dict[str, bytes]):
    """Packed token ids by word. Caches short words until full, as common words appear early."""

    def __init__(self, tokenizer: SentencePieceProcessor):
        self._splitter = tokenizer

    def __missing__(self, word: str) -> bytes:
        packed = np.array(self._splitter.encode(word), ID_TYPE).tobytes()
        if len(word) <= MAX_CACHED_WORD_CHARS and len(self) < REMEMBERED_WORDS:
            self[word] = packed
        return packed


class PieceEncoder:
    """Encodes individual texts with a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        fields = list(_iter_proto_fields(model))
        required = [
            raw for number, _, raw in fields if number in (_PIECE, _TRAINER_SPEC)
        ]
        self._splitter = SentencePieceProcessor(
            model_proto=b"".join([*required, _NO_NORMALIZATION])
        )
        pieces = [
            _parse_proto_message(value)
            for number, value, _ in fields
            if number == _PIECE
        ]
        is_byte = self._splitter.is_byte(list(range(len(pieces))))
        self._widths = np.where(
            is_byte, 1, [len(piece[_PIECE_TEXT]) for piece in pieces]
        )

        trainer_spec, normalizer_spec = (
            _parse_proto_message(
                b"".join(value for number, value, _ in fields if number == spec_field)
            )
            for spec_field in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        self._normalizer = Normalizer(
            CharacterMap.parse(normalizer_spec.get(_CHARACTER_MAP, b"")),
            tuple(
                piece[_PIECE_TEXT]
                for piece in pieces
                if piece.get(_PIECE_TYPE) == _USER_DEFINED
            ),
            add_dummy_space=normalizer_spec.get(_ADD_DUMMY_PREFIX, True),
            remove_extra_spaces=normalizer_spec.get(_REMOVE_EXTRA_SPACES, True),
            escape_spaces=normalizer_spec.get(_ESCAPE_SPACES, True),
            space_as_suffix=trainer_spec.get(_SPACE_AS_SUFFIX, False),
        )
        self._by_words = trainer_spec.get(
            _MODEL_TYPE
        ) == _BPE and _merges_stay_within_words(pieces)
        self._known_words = _WordCache(self._splitter)

    def encode(self, text: bytes, framed: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and byte offsets. Token `i` spans `text[offsets[i]:offsets[i + 1]]`."""
        normalized, alignment = self._normalizer.normalize(text)
        ids = self._split(normalized).astype(np.int64)
        byte_lengths = self._widths[ids]
        if (ids == self._splitter.unk_id()).any():
            pieces = self._splitter.encode_as_pieces(normalized.decode())
            byte_lengths = [len(piece.encode()) for piece in pieces]
        offsets = alignment[sizes_to_offsets(byte_lengths)]
        if framed:
            ids = np.concatenate(
                [[self._splitter.bos_id()], ids, [self._splitter.eos_id()]]
            )
            offsets = np.concatenate([offsets[:1], offsets, offsets[-1:]])
            if min(ids[0], ids[-1]) < 0:
                raise ValueError(
                    "the model has no begin and end ids to frame a text with"
                )
        return ids.astype(ID_TYPE), offsets

    def _split(self, normalized: bytes) -> np.ndarray:
        if not self._by_words:
            return np.array(self._splitter.encode(normalized), ID_TYPE)
        words = _WORD.findall(normalized.decode())
        return np.frombuffer(
            b"".join(map(self._known_words.__getitem__, words)), ID_TYPE
        )


def _merges_stay_within_words(pieces: list[dict]) -> bool:
    """Return whether the vocabulary allows words to be tokenized independently.

    An out-of-vocabulary space would merge with adjacent unknown tokens, and unused pieces are
    resegmented depending on context, so either rules this out.
    """
    vocab = [piece[_PIECE_TEXT].decode() for piece in pieces]
    has_unused = any(piece.get(_PIECE_TYPE) == _UNUSED for piece in pieces)
    return "▁" in vocab and not has_unused and all(map(_WORD.fullmatch, vocab))


def encode(docs: DataFrame, model: bytes, framed: bool = True) -> DataFrame:
    """Tokenize (doc_id, text) rows and return doc_id, n_tokens, `ids` and `bounds`.

    Token ids match the sentencepiece library's and are packed as little-endian uint32. Token `i`
    spans bytes `bounds[i]` to `bounds[i + 1]` of the UTF-8 text. `framed` adds BOS and EOS tokens
    with empty spans. If a character yields several tokens, all but the last have empty spans too.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows and null doc_ids
    pass through, other columns are ignored, and empty input returns an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    encode_batches = partial(_encode, broadcast_model, framed)
    return map_batches(
        docs.select("doc_id", "text"), encode_batches, f"doc_id long, {ENCODED_SCHEMA}"
    )


def decode(df: DataFrame, model: bytes) -> DataFrame:
    """Decode packed `ids` into `text`, replacing it if present. Null ids decode to empty text."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    df = df.drop("text")

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        slices = text_slices(batches, column="ids")
        return _decode(
            broadcast_model,
            (dict(zip(batch.column_names, batch.columns)) for batch in slices),
        )

    schema = StructType([*df.schema, StructField("text", StringType())])
    return map_batches(df, decode_batches, schema)


def round_trip(
    docs: DataFrame,
    model: bytes,
    framed: bool = True,
    carried: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode then decode in one Python process per task, passing through the `carried` columns."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def round_trip_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        return _decode(broadcast_model, _encode(broadcast_model, framed, batches))

    result_fields = StructType.fromDDL(f"{ENCODED_SCHEMA}, text string")
    schema = StructType([*docs.select(*carried).schema, *result_fields])
    return map_batches(docs.select(*carried, "text"), round_trip_batches, schema)


def _encode(
    model: Broadcast, framed: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    encoder = None
    for batch in text_slices(batches):
        encoder = encoder or PieceEncoder(model.value)
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        batch_ids, offsets = zip(
            *(encoder.encode(text or b"", framed) for text in texts)
        )
        yield {
            **{name: batch[name] for name in batch.column_names if name != "text"},
            "n_tokens": [len(ids) for ids in batch_ids],
            "ids": pa.array([ids.tobytes() for ids in batch_ids]),
            "bounds": list_array(offsets),
        }


def _decode(model: Broadcast, batches: Iterable[Columns]) -> Iterator[Columns]:
    decoder = SentencePieceProcessor(model_proto=model.value)
    for columns in batches:
        unpacked = (
            np.frombuffer(ids or b"", ID_TYPE) for ids in columns["ids"].to_pylist()
        )
        yield columns | {
            "text": [decoder.decode(ids.tolist()) or "" for ids in unpacked]
        }


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Yield (field number, value, raw bytes) for each field of a protobuf message."""
    end = 0
    while end < len(message):
        start = end
        tag, end = _read_varint(message, end)
        if tag & 7 == 0:
            value, end = _read_varint(message, end)
        else:
            size, end = (
                _read_varint(message, end)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], end)
            )
            value, end = message[end : end + size], end + size
        yield tag >> 3, value, message[start:end]


def _parse_proto_message(message: bytes) -> dict[int, int | bytes]:
    return {number: value for number, value, _ in _iter_proto_fields(message)}


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value = value | (data[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | data[pos] << shift, pos + 1
