"""Token counts of whole texts under a SentencePiece BPE model.

No piece of the model has a space inside or at its end, so a text's count is the sum of
the counts of its space-separated words. Words are looked up where the texts are read:
first among the corpus's frequent words, whose lengths every worker holds, then in the
worker's own cache of words it has encoded. No word is ever shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.session import read_table

_SPACED = re.compile(" +[^ ]*")


class WordLengths(dict):
    """Tokens per word: starts with the frequent words and keeps up to `room` further ones."""

    def __init__(self, model: bytes, frequent: dict[str, int], room: int = 300_000):
        import sentencepiece

        super().__init__(frequent)
        self._frequent, self._limit = frequent, len(frequent) + room
        self._encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, word: str) -> int:
        n = len(self._encode(word, num_threads=1))
        if len(word) <= 64:
            if len(self) >= self._limit:
                self.clear()
                self.update(self._frequent)
            self[word] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a whole text. The model writes a space as U+2581, so the two are alike."""
        if not text:
            return 0
        words = text.replace("▁", " ").split(" ")
        if "" not in words:
            return sum(map(self.__getitem__, words))
        total = 0
        for run in _SPACED.findall(" " + " ".join(words)):
            total += self[run[1:]] if len(run) > 1 else 1
        return total


def frequent_words(docs: DataFrame, text: str = "text", size: int = 50_000) -> list[str]:
    """About the `size` most frequent words of all texts.

    Each task counts its own texts and passes on its leading words alone, so what moves
    is bounded by tasks times `size / 4`. The list only saves time; counts never depend on it.
    """

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update((value.as_py() or "").split(" "))
                if len(seen) > 40 * size:
                    seen = Counter(dict(seen.most_common(10 * size)))
        top = [(w, n) for w, n in seen.most_common(size // 4) if n > 1 and 0 < len(w) <= 64]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    counted = docs.select(text).mapInArrow(leading, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in counted.orderBy(F.desc("n"), "word").limit(size).collect()]


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", limit: int = 4096, frequent: int = 50_000) -> DataFrame:
    """`docs`' doc_id with n_bytes, n_tokens and whether n_tokens is over `limit`.

    A null text counts as empty: no bytes, no tokens. Repeated rows stay repeated; other
    columns are not read. The driver reads the model file and hands it to the workers.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    known = WordLengths(model, {}, room=frequent)
    table = {w: known[w] for w in frequent_words(docs, text, frequent)}
    shared = docs.sparkSession.sparkContext.broadcast((model, table))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = WordLengths(*shared.value)
        for batch in batches:
            tokens = [lengths.count(v.as_py() or "") for v in batch.column(1)]
            size = pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    out = docs.select("doc_id", text).mapInArrow(counted, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return out.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 4,096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), model)
