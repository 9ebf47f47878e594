"""Byte-level BPE encoding and decoding with reuse of shared text.

Texts are cut where a rolling hash of the last bytes says so, so passages that documents
share are cut alike. A chunk is encoded once per worker and then taken from its cache.
Encoding a chunk alone is exact only between two places where a word surely ends; the
rest, on both sides of each join, is encoded again together with its neighbour, and the
stretch grows over further chunks until both of its ends are such places.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from curato.llm.words import gram_hashes, text_bytes
from curato.session import read_table

#: How byte-level BPE splits a text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between two printable ASCII characters always begins a new word.
_SAFE = re.compile(rb"(?<=[!-~]) (?=[!-~])")
_LONG = 8192


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class ChunkCodec:
    """Encodes and decodes texts as the vocabulary file's own library does.

    `reuse` is the number of chunks that are kept; `mean` is the mean length of a chunk in bytes.
    """

    def __init__(self, spec: str, reuse: int = 60_000, mean: int = 256):
        import tiktoken
        from tokenizers import Tokenizer

        parsed, letters = json.loads(spec), byte_alphabet()
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in parsed["model"]["vocab"].items() if t not in special}
        self._fast = tiktoken.Encoding("bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._plain = Tokenizer.from_str(spec)
        self._pieces: list[bytes] = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self._pieces[i] = token
        self._chunks: dict[bytes, tuple[int, int, bytes]] = {}
        self._joins: dict[bytes, bytes] = {}
        self._reuse, self._mask = reuse, np.uint64(mean - 1)

    def _ids(self, piece: bytes) -> bytes:
        text = piece.decode()
        if len(piece) > _LONG:  # merging one endless word takes the other library quadratic time
            return np.array(self._plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self._fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()

    def _joined(self, piece: bytes) -> bytes:
        ids = self._joins.get(piece)
        if ids is None:
            ids = self._ids(piece)
            if len(piece) <= 64:
                if len(self._joins) >= 4 * self._reuse:
                    self._joins.clear()
                self._joins[piece] = ids
        return ids

    def _chunk(self, chunk: bytes) -> tuple[int, int, bytes]:
        """Where the part of a chunk that can be encoded alone begins and ends, and its ids."""
        known = self._chunks.get(chunk)
        if known is None:
            first, last = _SAFE.search(chunk), -1
            if first:
                at = chunk.rfind(b" ")
                while not _SAFE.match(chunk, at):
                    at = chunk.rfind(b" ", 0, at)
                last = at
                known = first.start(), last, self._ids(chunk[first.start() : last]) if last > first.start() else b""
            else:
                known = -1, -1, b""
            if len(chunk) <= _LONG:
                if len(self._chunks) >= self._reuse:
                    self._chunks.clear()
                self._chunks[chunk] = known
        return known

    def cuts(self, data: np.ndarray) -> list[int]:
        """Ends of a text's chunks: where the hash of the last 16 bytes is low, never inside a character."""
        found = np.flatnonzero((gram_hashes(data.astype(np.uint64), 16) & self._mask) == 0) + 16
        found = found[found < len(data)]
        return [*found[(data[found] & 0xC0) != 0x80].tolist(), len(data)]

    def encode(self, data: np.ndarray) -> bytes:
        """The ids of a text, given as its UTF-8 bytes, as little-endian unsigned 32-bit integers."""
        whole, out, begin, pending = data.tobytes(), [], 0, b""
        for end in self.cuts(data):
            chunk, begin = whole[begin:end], end
            first, last, ids = self._chunk(chunk)
            if first < 0:
                pending += chunk
                continue
            out += (self._joined(pending + chunk[:first]), ids)
            pending = chunk[last:]
        out.append(self._joined(pending))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        pieces = self._pieces
        return b"".join([pieces[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", keep: bool = True) -> DataFrame:
    """doc_id with n_tokens, the digests of the ids and of the decoded text, and with `keep`
    the ids and the decoded text themselves (`ids` as little-endian 32-bit integers, `decoded`).

    A null text is encoded as an empty one. Repeated rows stay repeated; other columns are
    not read. The vocabulary's special strings become their special tokens, as by default.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChunkCodec(spec.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                data, offsets = text_bytes(part.column(1))
                rows: list[tuple] = []
                for begin, end in zip(offsets[:-1], offsets[1:]):
                    ids = codec.encode(data[begin:end])
                    back = codec.decode(ids)
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(back.encode()).hexdigest(), *([ids, back] if keep else [])))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.binary(), pa.string()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *(["ids", "decoded"] if keep else [])]
    kinds = [docs.schema["doc_id"].dataType.simpleString(), "long", "string", "string", "binary", "string"]
    return docs.select("doc_id", text).mapInArrow(coded, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


def document_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents and their decoded texts, as digests to compare encodings by."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(read_table(spark, data_dir, "documents"), vocabulary, keep=False)
