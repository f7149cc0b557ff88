"""Subword encoding with spans: every piece of a text is traced back to the bytes it came from.

A text is first normalised through the model's compiled character map.  At each position the longest
prefix in the map's double-array trie is replaced, and the source position of every output byte is
recorded.  Merging then happens between white-space boundaries, which no piece of these
vocabularies crosses, so each worker encodes a distinct word once.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.textscan import WORD_SLICE_BYTES, slices

SPACE = "▁"
CACHED_UNITS = 1_000_000
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class CharacterMap:
    """Longest-prefix normalisation through a compiled map: a trie, then the zero-ended replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.trie = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.strings = compiled[4 + size :]

    def replacement(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``text[at:]``."""

        def offset(unit: int) -> int:
            return (unit >> 10) << ((unit & 512) >> 6)

        node, found = offset(self.trie[0]), None
        for i in range(at, len(text)):
            node ^= text[i]
            if node >= len(self.trie):
                break
            unit = self.trie[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= offset(unit)
            if unit >> 8 & 1:
                start = self.trie[node] & 0x7FFFFFFF
                found = i + 1 - at, self.strings[start : self.strings.index(b"\0", start)]
        return found


class Encoder:
    """Encodes and decodes as the model's own library does, and knows where each piece came from.

    For BPE models with byte fallback and without user-defined symbols.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        crossing = any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        if not proto.trainer_spec.byte_fallback or crossing or any(p.type == p.USER_DEFINED for p in proto.pieces):
            raise ValueError("only models with byte fallback whose pieces keep to white-space boundaries are supported")
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.squeeze, self.prefix = spec.remove_extra_whitespaces, spec.add_dummy_prefix
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])
        width = len(str(len(proto.pieces))) + 1
        decimals = b"".join(f"{i},".encode().ljust(width, b"\0") for i in range(len(proto.pieces)))
        self.decimals = np.frombuffer(decimals, np.uint8).reshape(-1, width)
        self.library = SentencePieceProcessor(model_proto=model)
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        self.merger = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.known: dict[str, bytes] = {}

    def normalise(self, text: bytes) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the source byte it came from."""
        out, source = bytearray(), array("q")
        if self.map is None:
            out, source = text, np.arange(len(text) + 1)
        else:
            at = 0
            while at < len(text):
                found = self.map.replacement(text, at)
                if found is None:
                    step = 1
                    while at + step < len(text) and text[at + step] & 0xC0 == 0x80:
                        step += 1
                    found = step, text[at : at + step]
                out += found[1]
                source.extend([at] * len(found[1]))
                at += found[0]
            source.append(len(text))
            source = np.frombuffer(source, np.int64)
        data = np.frombuffer(bytes(out), np.uint8)
        if self.squeeze and len(data):  # no spaces at the ends and no two in a row
            blank = data == 32
            keep = ~blank | np.r_[False, ~blank[:-1]]
            last = np.flatnonzero(~blank)[-1] + 1 if not blank.all() else 0
            keep[last:] = False
            data, source = data[keep], np.r_[source[:-1][keep], source[last]]
        if not len(data):
            return "", source[-1:]
        width = np.where(data == 32, 3, 1)  # a space becomes a mark of three bytes
        first = np.repeat(source[:-1], width)
        text = data.tobytes().decode("utf-8", "replace").replace(" ", SPACE)
        if self.prefix:
            return SPACE + text, np.r_[np.full(3, source[0]), first, source[-1]]
        return text, np.r_[first, source[-1]]

    def ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The piece ids of each normalised text."""
        split = [_UNIT.findall(t) for t in texts]
        if len(self.known) > CACHED_UNITS:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, [array("i", x).tobytes() for x in self.merger.encode(new, num_threads=1)], strict=True))
        for units in split:
            yield np.frombuffer(b"".join([self.known[u] for u in units]), np.int32)

    def encode(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text the ids of its pieces, and the first byte and end of each piece in the source."""
        normal = [self.normalise(t) for t in texts]
        for (_, source), ids in zip(normal, self.ids([n for n, _ in normal]), strict=True):
            edges = source[np.append(0, np.cumsum(self.lengths[ids]))] if len(ids) else source[:1]
            yield ids, edges[:-1], edges[1:]

    def digests(self, ids: np.ndarray, ends: np.ndarray) -> tuple[int, int, str, str]:
        decimal = self.decimals[ids].ravel()
        decimal = decimal[decimal > 0][:-1].tobytes()
        decoded = self.library.decode(ids.tolist()).encode()
        return len(ids), int(ends[-1]) if len(ids) else 0, sha256(decimal).hexdigest(), sha256(decoded).hexdigest()


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    """The worker's own encoder for a model."""
    return Encoder(model)


def _encoded(model: bytes, digests: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            for part in slices(batch.column(1), WORD_SLICE_BYTES):
                ids = batch.column(0).slice(part.first, part.n)
                texts = own.encode([part.text(i) for i in range(part.n)])
                if digests:
                    rows = [own.digests(p, end) for p, _, end in texts]
                    columns = [pa.array(c) for c in zip(*rows, strict=True)]
                    names = ["doc_id", "n_tokens", "n_bytes", "ids_sha256", "decoded_sha256"]
                else:
                    rows = list(texts)
                    kinds = [pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
                    columns = [pa.array(list(c), k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                    names = ["doc_id", "ids", "starts", "ends"]
                yield pa.RecordBatch.from_arrays([ids, *columns], names)

    return run


def _over(docs: DataFrame, model_file: str, id_col: str, text_col: str, digests: bool, schema: str) -> DataFrame:
    with open(model_file, "rb") as f:
        model = f.read()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(_encoded(model, digests), schema)


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text into pieces: doc_id, ids, and starts and ends (the source bytes of each piece).

    One row per input row, whatever its id.  A null or empty text has no pieces.  Other columns are ignored.
    """
    return _over(docs, model_file, id_col, text_col, False, "doc_id long, ids array<int>, starts array<long>, ends array<long>")


def encoding_digests(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again, and return digests of both instead of the ids.

    Returns doc_id, n_tokens, n_bytes (source bytes that the pieces span), ids_sha256 (of the decimal
    ids joined by commas) and decoded_sha256.  Rows are treated as in :func:`encode_documents`.
    """
    schema = "doc_id long, n_tokens long, n_bytes long, ids_sha256 string, decoded_sha256 string"
    return _over(docs, model_file, id_col, text_col, True, schema)
