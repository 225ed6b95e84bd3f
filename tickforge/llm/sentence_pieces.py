"""SentencePiece encoding that keeps the byte span of every piece, and decoding.

The library gives the ids.  Beside it, the text is normalised as the model says,
by the longest prefix found in its compiled character map, while recording which
source byte each normalised byte comes from.  The pieces lie end to end in the
normalised text, so their lengths summed up and looked up in that record are
their spans in the original text.
"""

from __future__ import annotations

import os
import struct
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.arrow_maps import list_array, map_texts
from tickforge.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁".encode()


class CharacterMap:
    """Replacement rules compiled into a double-array trie, followed by the replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4 if blob else 0).tolist()
        self.texts = blob[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest key that starts at ``at``, and its replacement."""
        units, found = self.units, None
        node = _offset(units[0])
        for i in range(at, len(data)):
            node ^= data[i]
            unit = units[node] if node < len(units) else 0
            if unit & 0x800000FF != data[i]:
                break
            node ^= _offset(unit)
            if unit >> 8 & 1:
                start = units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.texts[start:self.texts.index(b"\0", start)]
        return found


def _offset(unit: int) -> int:
    return unit >> 10 << ((unit & 1 << 9) >> 6)


class PieceCodec:
    """A model's encoder with source spans.  It must have byte fallback: an unknown piece has no fixed length."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        self.library = SentencePieceProcessor(model_proto=model)
        self.proto = ModelProto.FromString(model)
        self.spec = self.proto.normalizer_spec
        if not self.proto.trainer_spec.byte_fallback:
            raise ValueError("the model has no byte fallback")

    @cached_property
    def lengths(self) -> np.ndarray:
        """Normalised bytes that each id stands for."""
        kinds = self.proto.SentencePiece
        return np.array([{kinds.BYTE: 1, kinds.CONTROL: 0}.get(p.type, len(p.piece.encode()))
                         for p in self.proto.pieces])

    def normalise(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """Normalised text and, for each of its bytes and its end, the source byte it starts from."""
        return align(data, self.spec)

    def spans(self, data: bytes, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end byte in the source of each piece."""
        text, source = self.normalise(data)
        ends = np.cumsum(self.lengths[ids])
        if len(ids) and ends[-1] != len(text):
            raise ValueError("pieces and normalised text differ in length")
        places = source[np.concatenate([[0], ends]).astype(np.int64)]
        return places[:-1], places[1:]


def align(data: bytes, spec) -> tuple[bytes, np.ndarray]:
    """Normalise by a normaliser specification, recording where each byte comes from."""
    if spec.precompiled_charsmap:
        data, source = _mapped(data, CharacterMap(spec.precompiled_charsmap))
    else:
        source = np.arange(len(data) + 1, dtype=np.int32)
    if spec.remove_extra_whitespaces:
        raw = np.frombuffer(data, np.uint8)
        blank = raw == 32
        keep = ~(blank & np.concatenate([[True], blank[:-1]])) if len(raw) else blank
        last = len(data.rstrip(b" "))
        keep[last:] = False
        data, source = raw[keep].tobytes(), np.append(source[:-1][keep], source[last])
    if not data:
        return b"", source[-1:]
    mark = SPACE_MARK if spec.escape_whitespaces else b" "
    widths = np.where(np.frombuffer(data, np.uint8) == 32, len(mark), 1)
    source = np.append(np.repeat(source[:-1], widths), source[-1])
    data = data.replace(b" ", mark)
    if spec.add_dummy_prefix:
        data, source = mark + data, np.concatenate([np.full(len(mark), source[0]), source])
    return data, source


def _mapped(data: bytes, table: CharacterMap) -> tuple[bytes, np.ndarray]:
    out, source, at = [], [], 0
    while at < len(data):
        width = 1 if data[at] < 0xC0 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4
        width, text = table.longest(data, at) or (width, data[at:at + width])
        out.append(text)
        source += [at] * len(text)
        at += width
    return b"".join(out), np.array([*source, at], dtype=np.int32)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 spans: bool = True) -> DataFrame:
    """Ids (end id last), piece spans and the decoded text of every row.

    Adds ``ids``, ``decoded`` and, unless ``spans`` is off, ``starts`` and ``ends``
    (byte offsets in the UTF-8 source; the end id spans nothing) to the columns
    ``keep``; a kept column of one of these names is replaced.  Spans are worked out
    and checked in either case.  A null text is an empty one and gives the end id
    alone.  Texts are encoded whole, row by row, so repeated rows repeat and an empty
    table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a vocabulary file: a few MB whatever the corpus

    def run():
        codec = PieceCodec(shared.value)
        eos = codec.library.eos_id()

        def apply(texts: list[bytes]) -> list[pa.Array]:
            rows = codec.library.encode([t.decode() for t in texts], num_threads=1)
            ids, starts, ends = [], [], []
            for data, row in zip(texts, rows, strict=True):
                row.append(eos)
                ids.append(np.array(row, dtype=np.int32))
                start, end = codec.spans(data, ids[-1])
                starts.append(start)
                ends.append(end)
            more = [list_array(starts, pa.int32()), list_array(ends, pa.int32())] if spans else []
            return [list_array(ids, pa.int32()), pa.array([codec.library.decode(r) for r in rows], pa.string()), *more]

        return apply

    schema = "ids array<int>, decoded string" + ", starts array<int>, ends array<int>" * spans
    return map_texts(docs, text, list(keep), schema, run)


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the 32k model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every stored document."""
    done = encode_texts(read_table(spark, base, "documents"), read_model(), spans=False)
    return done.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
