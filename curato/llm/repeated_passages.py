"""Remove passages that an earlier document already holds, word for word.

A window of `width` successive words is an edge of a de Bruijn graph, from its first words
to its last. Following a text, successive edges that share the same least short word
sequence (their node) are compacted into one path, which is the row that Spark moves.
Paths of all documents meet at their node, where each edge finds the nearest earlier
document that seems to have it, going by short hashes. Both places are source coordinates
(document, first word, edges). The earlier document sends the words that stand there, and
the later one loses its passage only where it has the very same words. Where they differ,
the search goes on from the earlier document to the one before it that seemed to match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.llm.staging import staged
from curato.llm.words import gram_hashes, slices, split_words, word_numbers
from curato.session import read_table

_NODE = 5
#: `place` is the text's key and the first word, in 32 bits each. `codes` has 32 bits per
#: edge; settled edges have no codes, only their number.
_PATH = "node int, doc_id long, place long, settled int, codes binary"
#: A span and where an earlier document should have it. Spans that are already confirmed
#: name their own document, and -1 as the place.
_SPAN = "doc_id long, text_key int, start int, edges int, in_doc long, in_key int, at int"
_CONFIRMED = _SPAN + ", words binary"
#: Where a window of a text seemed to be in an earlier document, but is not.
_DOUBT = "struct<start:int,in_doc:bigint,in_key:int,at:int>"


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each run of `width` successive ones."""
    span, out = 1, values
    while span * 2 <= width:
        out, span = np.minimum(out[:-span], out[span:]), span * 2
    rest = width - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of the runs in which every key stays the same."""
    if not len(keys[0]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begin = np.flatnonzero(np.r_[True, np.logical_or.reduce([k[1:] != k[:-1] for k in keys])])
    return begin, np.diff(np.r_[begin, len(keys[0])])


def _earlier(codes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each code the place of its equal in the nearest earlier document, or -1.

    Equal codes must come in the order of their documents. Several equals in one document
    are paired in turn with those of the earlier one, so that whole passages stay aligned.
    """
    out = np.full(len(codes), -1)
    order = np.argsort(codes, kind="stable")
    begin, length = _runs(codes[order], doc[order])
    follows = np.zeros(len(begin), bool)
    follows[1:] = codes[order[begin[1:]]] == codes[order[begin[:-1]]]
    run = np.repeat(np.arange(len(begin)), length)
    at = np.flatnonzero(follows[run])
    run = run[at]
    out[order[at]] = order[begin[run - 1] + np.minimum(at - begin[run], length[run - 1] - 1)]
    return out


def _binary(codes: np.ndarray, begin: np.ndarray, length: np.ndarray) -> pa.Array:
    """One binary value per run of adjoining codes."""
    offsets = np.r_[begin, begin[-1:] + length[-1:]] if len(begin) else np.zeros(1, np.int64)
    return pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer((offsets * codes.itemsize).astype(np.int32).tobytes()), pa.py_buffer(codes.tobytes())])


def _unpacked(codes: pa.Array, kind: type) -> np.ndarray:
    """The codes of all binary values in a row."""
    offsets = np.frombuffer(codes.buffers()[1], np.int32)[codes.offset : codes.offset + len(codes) + 1]
    return np.frombuffer(codes.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].view(kind)


def paths(docs: DataFrame, width: int) -> DataFrame:
    """The compacted paths of all texts. Edges that a smaller document of the same slice
    of texts has too, word for word, are settled there and then; they travel as coordinates
    without codes."""

    def compacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(2), 4 << 20):
                ids, keys = (batch.column(i).slice(at, len(texts)).to_numpy() for i in (0, 1))
                order = np.argsort(ids, kind="stable")
                ids, keys, texts = ids[order], keys[order], texts.take(pa.array(order))
                w = split_words(texts)
                edge = gram_hashes(w.hash, width)
                if not len(edge):
                    continue
                inside = np.flatnonzero(w.doc[: len(edge)] == w.doc[width - 1 :])
                node = _least(gram_hashes(w.hash, _NODE), width - _NODE + 1)[inside]
                edge, row = edge[inside], w.doc[inside]
                start = inside - w.first[row]
                earlier = _earlier(edge, ids[row])
                known = earlier >= 0
                if known.any():
                    word, here, there = word_numbers(texts, w), inside[known], inside[earlier[known]]
                    known[known] = np.logical_and.reduce([word[here + i] == word[there + i] for i in range(width)])
                for part, codes in ((known, False), (~known, True)):
                    pick = np.flatnonzero(part)
                    begin, length = _runs(row[pick], start[pick] - np.arange(len(pick)), *([node[pick]] if codes else []))
                    head = pick[begin]
                    packed = _binary(edge[pick].astype(np.uint32), begin, length) if codes else pa.array([b""] * len(head), pa.binary())
                    columns = [(node[head] >> np.uint64(32)).astype(np.uint32).view(np.int32), ids[row[head]], keys[row[head]].astype(np.int64) << 32 | start[head],
                               (0 if codes else 1) * length.astype(np.int32)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), packed], _names(_PATH))

    texts = docs.where("doc_id is not null and text is not null")
    return texts.select(F.col("doc_id").cast("long"), F.hash("text"), "text").mapInArrow(compacted, _PATH)


def repeated_spans(docs: DataFrame, width: int = 13) -> DataFrame:
    """Runs of edges that a document with a smaller doc_id seems to have too, and where it has them."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come by node, then document. Of the node that a batch ends in, the last place
        # of each edge is carried over, and the one before it in an earlier document.
        last, held = None, None
        for batch in batches:
            known = pa.compute.greater(batch.column(3), 0)
            part = batch.filter(known)
            if part.num_rows:
                doc, place, edges = (part.column(i).to_numpy() for i in (1, 2, 3))
                key = (place >> 32).astype(np.int32)
                columns = [doc, key, place.astype(np.int32), edges, doc, key, np.full(len(doc), -1, np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], _names(_SPAN))
            part = batch.filter(pa.compute.invert(known))
            if not part.num_rows:
                continue
            node, doc, place = (part.column(i).to_numpy() for i in range(3))
            key, start = (place >> 32).astype(np.int32), place.astype(np.int32)
            length = pa.compute.binary_length(part.column(4)).to_numpy() // 4
            row = np.repeat(np.arange(len(node)), length)
            edge = _unpacked(part.column(4), np.uint32)
            place = (start[row] + np.arange(len(row)) - (np.cumsum(length) - length)[row]).astype(np.int32)
            own = (edge, doc[row], key[row], place)
            old = len(held[0]) if last == node[0] else 0
            edge, doc, key, place = (np.r_[h, o] for h, o in zip(held, own)) if old else own
            earlier = _earlier(edge, doc)
            pick = old + np.flatnonzero(earlier[old:] >= 0)
            there = earlier[pick]
            head, count = _runs(row[pick - old], pick - np.arange(len(pick)), doc[there], key[there], place[there] - place[pick])
            here, there = pick[head], there[head]
            columns = [doc[here], key[here], place[here], count.astype(np.int32), doc[there], key[there], place[there]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], _names(_SPAN))
            tail = np.flatnonzero(np.r_[np.full(old, node[0] == node[-1]), node[row] == node[-1]])[::-1]
            final = tail[np.unique(edge[tail], return_index=True)[1]]
            keep = np.r_[earlier[final][earlier[final] >= 0], final]
            last, held = node[-1], (edge[keep], doc[keep], key[keep], place[keep])

    return paths(docs, width).repartition("node").sortWithinPartitions("node", "doc_id").mapInArrow(repeated, _SPAN)


def _with_words(texts: DataFrame, spans: DataFrame, width: int) -> DataFrame:
    """Each span with the words that the earlier document has there; null if already confirmed.

    Spans that adjoin in both documents are joined. As every document asks the nearest
    earlier one, a passage that many documents share burdens none of them.
    """

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part, rows = batch.slice(first, 256), []
                for id_, own_key, text, asked in zip(*part.columns):
                    if not id_.is_valid:
                        continue
                    words = text.as_py().encode().split()
                    doc, key, start, edges, at = (asked.values.field(i).to_numpy() for i in range(5))
                    shift = np.where(at < 0, -1 << 40, at.astype(np.int64) - start)
                    order = np.lexsort((start, shift, key, doc))
                    doc, key, start, shift, at, end = (x[order] for x in (doc, key, start, shift, at, start + edges))
                    new = np.logical_or.reduce([x[1:] != x[:-1] for x in (doc, key, shift)] + [start[1:] > end[:-1]])
                    head = np.flatnonzero(np.r_[True, new])
                    size = np.maximum.reduceat(end, head) - start[head]
                    for d, k, s, n, a in zip(*(x.tolist() for x in (doc[head], key[head], start[head], size, at[head]))):
                        own = (id_.as_py(), own_key.as_py(), a)
                        rows.append((d, k, s, n, *own, b" ".join(words[a : a + n + width - 1]) if a >= 0 else None))
                if rows:
                    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], _names(_CONFIRMED))

    asked = spans.groupBy(F.col("in_doc").alias("id"), F.col("in_key").alias("text_key")).agg(
        F.collect_set(F.struct("doc_id", "text_key", "start", "edges", "at")).alias("asked"))
    return texts.join(asked, ["id", "text_key"]).select(F.col("doc_id").cast("long"), "text_key", "text", "asked").mapInArrow(told, _CONFIRMED)


def _cut(texts: DataFrame, spans: DataFrame, width: int, keep: bool) -> DataFrame:
    """The texts without those of their `spans` that the earlier documents have word for word.

    A text with windows for which that is not so lists them as `doubts`, and what it did lose as `found`.
    """

    def compared(words: list[bytes], spans: pa.StructArray) -> tuple[list[tuple], list[tuple]]:
        found, doubts = [], []
        for begin, edges, in_doc, in_key, at, there in zip(*(spans.field(i).to_pylist() for i in range(6))):
            if there is None or b" ".join(words[begin : begin + edges + width - 1]) == there:
                found.append((begin, edges))
                continue
            other = there.split()
            for i in range(edges):
                same = words[begin + i : begin + i + width] == other[i : i + width]
                (found if same else doubts).append((begin + i, 1) if same else (begin + i, in_doc, in_key, at + i))
        return found, doubts

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for id_, text, spans in zip(part.column(0), part.column(3), part.column(4)):
                    words, found, doubts = (text.as_py() or "").encode().split(), [], []
                    total = len(words)
                    if spans.is_valid and id_.is_valid:
                        found, doubts = compared(words, spans.values)
                        depth = np.zeros(total + 1, np.int64)
                        for begin, edges in found:
                            depth[begin] += 1
                            depth[begin + edges + width - 1] -= 1
                        words = list(compress(words, np.cumsum(depth[:-1]) == 0))
                    kept = b" ".join(words)
                    made = (total, total - len(words), hashlib.sha256(kept).hexdigest(), kept.decode() if keep else None)
                    rows.append((*made, [dict(zip(("start", "edges"), f)) for f in found] if doubts else [], [dict(zip(("start", "in_doc", "in_key", "at"), d)) for d in doubts]))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *columns], names)

    own = spans.groupBy(F.col("doc_id").alias("id"), "text_key").agg(F.collect_set(F.struct("start", "edges", "in_doc", "in_key", "at", "words")).alias("spans"))
    names = ["doc_id", "id", "text_key", "n_words", "n_removed", "kept_sha256", "kept", "found", "doubts"]
    place = pa.struct([("start", pa.int32()), ("edges", pa.int32())])
    doubt = pa.struct([("start", pa.int32()), ("in_doc", pa.int64()), ("in_key", pa.int32()), ("at", pa.int32())])
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(place), pa.list_(doubt))
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, id long, text_key int, n_words long, n_removed long, kept_sha256 string, kept string, "
    joined = texts.join(own, ["id", "text_key"], "left").select("doc_id", "id", "text_key", "text", "spans")
    return joined.mapInArrow(cut, schema + f"found array<struct<start:int,edges:int>>, doubts array<{_DOUBT}>")


def remove_repeated(docs: DataFrame, width: int = 13, keep: bool = True) -> DataFrame:
    """doc_id, n_words, n_removed, the kept words' digest and, with `keep`, the kept words as `kept`.

    A word goes when a window of `width` words that covers it also starts in a document with a
    smaller doc_id. Texts of fewer words stay whole; a null text has no words. Documents
    without an id stay whole and count for no other. Rows that share an id are not smaller
    than each other, so repeated rows stay alike. Other columns are not read.

    Short hashes that are equal by chance cost another look at the few texts concerned, each
    time at the next earlier document, until the words agree or no document is left.
    """
    # Neither key is ever null, so both joins read the same shuffled texts.
    texts = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.hash("text").alias("text_key"))
    spans = staged(repeated_spans(docs, width), "spans")
    latest, done = staged(_cut(texts, _with_words(texts, spans, width), width, keep), "passages"), []
    while True:
        asked = latest.select(F.col("id").alias("own"), F.col("text_key").alias("own_key"), F.inline("doubts")).alias("asked")
        before = spans.where("at >= 0").alias("before")
        further = staged(asked.join(before, F.expr(
            "asked.in_doc = before.doc_id and asked.in_key = before.text_key and asked.at >= before.start and asked.at < before.start + before.edges")
        ).selectExpr("own as id", "own_key as text_key", "asked.start", "1 as edges", "before.in_doc", "before.in_key", "before.at + asked.at - before.start as at"), "further")
        if further.isEmpty():
            break
        # Texts without a further place to look are done. The others are few: Spark sees the size of
        # their table and sends it to the texts, rather than the texts to it.
        keys = ["id", "text_key"]
        again = further.select(*keys).distinct()
        found = latest.join(again, keys, "left_semi").select("id", "text_key", F.inline("found")).select(
            "*", F.col("id").alias("in_doc"), F.col("text_key").alias("in_key"), F.lit(-1).alias("at"))
        looked = staged(found.union(further).withColumnRenamed("id", "doc_id"), "looked")
        done.append(latest.join(again, keys, "left_anti"))
        latest = staged(_cut(texts.join(again, keys, "left_semi"), _with_words(texts, looked, width), width, keep), "passages")
    names = ["doc_id", "n_words", "n_removed", "kept_sha256", *(["kept"] if keep else [])]
    result = latest.select(*names)
    for part in done:
        result = result.union(part.select(*names))
    return result


def document_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 13-word passages of earlier ones."""
    return remove_repeated(read_table(spark, data_dir, "documents"), keep=False)
