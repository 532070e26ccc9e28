"""SentencePiece encoding (Viterbi search over an Aho-Corasick automaton) and decoding."""

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from velolake.llm.blocks import (
    ID_LIST_TYPE,
    WordCache,
    Words,
    arrow_text,
    lengths_to_offsets,
    text_blocks,
)

_SPACE_MARK = "▁"

# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Return each row's ``doc_id``, its token ``ids``, and whether they round-trip to the text.

    ``model`` is a serialized SentencePiece model; see ``PieceCodec`` for how it is used.
    No shuffle is needed. Null or empty text has no ids. Each row is encoded in full, regardless of
    id, length or duplicates. Other columns are ignored, and empty input produces no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(broadcast_model.value)
        for block in text_blocks(batches):
            ids = codec.encode(block["text"])
            round_trip = pc.equal(codec.decode(ids), block["text"].cast(pa.binary()))
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "ids": ids, "round_trip": round_trip}
            )

    texts = docs.select(col("doc_id").cast("bigint"), arrow_text())
    return texts.mapInArrow(encode, "doc_id bigint, ids array<int>, round_trip boolean")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from its ``ids``.

    A null list decodes to empty text. Control ids produce no output, null or out-of-vocabulary ids
    decode as the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(broadcast_model.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    ids = coalesce(col("ids"), array()).cast("array<int>").alias("ids")
    return (
        encoded.select(col("doc_id").cast("bigint"), ids)
        .mapInArrow(decode, "doc_id bigint, text binary")
        .withColumn("text", make_valid_utf8(col("text").cast("string")))
    )


class PieceCodec:
    """Segments text into the highest-scoring piece sequence; ties favour the longer last piece.

    A unigram model's scores are log probabilities, and the output matches SentencePiece. A BPE
    model stores merge ranks, which are converted to log probabilities using Zipf's law. The ids are
    then valid and similar in number, but may differ from those that applying the merges would give.

    An out-of-vocabulary character falls back to byte pieces if the model has them, and otherwise
    to the unknown piece.
    """

    def __init__(self, model: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model)
        piece_ids = range(model.vocab_size())
        self._spellings = pa.array(
            [self._spelling(piece_id) for piece_id in piece_ids], pa.binary()
        )
        self._byte_ids = {
            self._spelling(i)[0]: i for i in piece_ids if model.is_byte(i)
        }
        self._prefix = " " if model.normalize("a") == _SPACE_MARK + "a" else ""
        self._is_verbatim = self._normalised(" Aﬁ\t  b") == self._prefix + " Aﬁ\t  b"

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        scores = {
            i: model.get_score(i)
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            scores = {piece_id: -math.log(piece_id + 1) for piece_id in scores}
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY

        self._automaton = ahocorasick.Automaton()
        for piece_id, score in scores.items():
            piece = self._spelling(piece_id).decode()
            self._automaton.add_word(piece, (len(piece), score, piece_id))
        self._automaton.make_automaton()
        self._spans_words = any(
            " " in piece.lstrip(" ") for piece in self._automaton.keys()
        )
        self._cache = WordCache(
            lambda words: pa.array(map(self._best_path, words), ID_LIST_TYPE)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        if self._is_verbatim:
            texts = texts.cast(pa.string())
            prefixes = pc.if_else(pc.equal(texts, ""), "", self._prefix)
            texts = pc.binary_join_element_wise(prefixes, texts, "")
        else:
            texts = pa.array(map(self._normalised, texts.to_pylist()), pa.string())
        return self._cache.ids_of(self._segments(texts))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to bytes."""
        flat_ids = ids.values.fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        pieces = self._spellings.take(
            np.where(in_vocab, flat_ids, self._model.unk_id())
        )
        texts = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pieces), b"")
        unprefixed = pc.binary_replace_slice(texts, 0, len(self._prefix), "")
        return pc.if_else(pc.starts_with(texts, self._prefix), unprefixed, texts)

    def _best_path(self, segment: str) -> list[int]:
        """Find the highest-scoring piece ids for ``segment`` with a single-pass Viterbi search.

        At each character the automaton follows its output links to every piece that ends there,
        longest first, and each match relaxes the best score for that position.
        """
        unknown = (1, self._unknown_score, None)
        best_scores = [0.0]
        backpointers = [unknown] * len(segment)
        frontier = 0
        for end, piece in self._automaton.iter(segment):
            while frontier <= end:
                best_scores.append(best_scores[frontier] + unknown[1])
                frontier += 1
            score = best_scores[frontier - piece[0]] + piece[1]
            if score > best_scores[frontier]:
                best_scores[frontier], backpointers[end] = score, piece

        reversed_ids, position = [], len(segment)
        while position:
            length, _, piece_id = backpointers[position - 1]
            position -= length
            if piece_id is not None:
                reversed_ids.append(piece_id)
            elif self._byte_ids:
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in segment[position].encode()[::-1]
                )
            elif reversed_ids[-1:] != [self._model.unk_id()]:
                reversed_ids.append(self._model.unk_id())
        return reversed_ids[::-1]

    def _segments(self, texts: pa.Array) -> Words:
        """Split texts before each run of spaces, unless any piece spans a word boundary."""
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        data = texts.buffers()[2] or pa.py_buffer(b"")
        is_boundary = np.zeros(text_offsets[-1] + 1, bool)
        if not self._spans_words:
            is_space = np.frombuffer(data, np.uint8, text_offsets[-1]) == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), data
        )
        return Words.of(
            pa.ListArray.from_arrays(
                np.searchsorted(boundaries, text_offsets), segments
            )
        )

    def _normalised(self, text: str) -> str:
        return self._model.normalize(text).replace(_SPACE_MARK, " ")

    def _spelling(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if self._model.is_control(piece_id) or self._model.is_unknown(piece_id):
            return self._model.decode([piece_id]).encode()
        return piece.replace(_SPACE_MARK, " ").encode()
