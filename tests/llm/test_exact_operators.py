"""Operators whose result can be stated exactly, against plain Python on small invented texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curato.llm import bpe, fingerprints, mixing, near_duplicates, pii, repeated_passages, sharding, token_counts, words
from curato.session import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, rank int, class string"


def invented(seed: int = 5, n: int = 240) -> list[tuple]:
    """Made-up texts with copies, near copies, shared passages, nulls, repeated rows and a repeated id."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "😀", "The", "the", "a.b@c.de", "1.2.3.4", "+1 (202) 555-0101"]
    texts: list[str | None] = []
    passage = " ".join(rng.choice(vocabulary) for _ in range(30))
    for i in range(n):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([1, 3, 12, 13, 40, 150]))]
        if i % 5 == 0 and len(texts) > 3:
            words = (rng.choice(texts) or "x").split(" ")
            if i % 10 == 0:
                words[rng.randrange(len(words))] = "changed"
        if i % 7 == 0:
            words.insert(rng.randrange(len(words) + 1), passage)
        texts.append(rng.choice([" ", " ", "  ", "\n"]).join(words))
    texts += [None, None, "", " \t\n", "x" * 5000, "a " * 3000, "same words " * 40, "same words " * 40]
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "x", 1, "y") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (5, "another text under a known id", "s1", "x", 1, "y"), (None, texts[1], "s0", "x", 1, "y")]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return invented()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def key(row) -> tuple:
    return tuple((v is None, v) for v in row)


def same(got, want) -> None:
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_repeated_passages(docs, rows, empty):
    first: dict[tuple, int] = {}
    split = [(i, WORD.findall(t or "")) for i, t, *_ in rows]
    for i, w in split:
        for k in range(len(w) - 12):
            if i is not None:
                gram = tuple(w[k : k + 13])
                first[gram] = min(first.get(gram, i), i)
    want = []
    for i, w in split:
        gone = [False] * len(w)
        for k in range(len(w) - 12):
            if i is not None and first[tuple(w[k : k + 13])] < i:
                gone[k : k + 13] = [True] * 13
        want.append((i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    same(repeated_passages.remove_repeated(docs).select("doc_id", "n_words", "n_removed", "kept").collect(), want)
    assert sum(w[2] for w in want) > 500
    assert repeated_passages.remove_repeated(empty).count() == 0


@pytest.fixture(scope="module")
def twins() -> list[list[str]]:
    """Pairs of made-up windows of 13 words around the same five, different but with equal short hashes."""
    rng = np.random.default_rng(6)
    names = np.array([f"w{i}" for i in range(3000)])
    value = words.split_words(pa.array([" ".join(names)])).hash
    fives = rng.integers(0, 3000, (200_000, 5))
    common = fives[np.argmin([words.gram_hashes(value[f], 5)[0] for f in fives])]
    drawn = rng.integers(0, 3000, (400_000, 13))
    drawn[:, 4:9] = common
    codes = words.gram_hashes(value[drawn].ravel(), 13)[::13].astype(np.uint32)
    order = np.argsort(codes, kind="stable")
    equal = np.flatnonzero(codes[order][1:] == codes[order][:-1])
    assert len(equal) > 5
    return [[" ".join(names[drawn[order[t + i]]]) for i in (0, 1)] for t in equal]


def test_passages_with_like_hashes_are_no_repeats(spark, twins):
    pairs = [text for pair in twins for text in pair]
    got = repeated_passages.remove_repeated(spark.createDataFrame(list(enumerate(pairs)), "doc_id long, text string"))
    assert got.where("n_removed > 0").count() == 0


def test_a_like_hash_hides_no_repeat(spark, twins):
    """The nearest document that seems to have the passage has another; one before it has the same."""
    one, other = twins[0]
    texts = [one, other, other, one, "more " + one + " after"]
    apart = [spark.createDataFrame([(i, t)], "doc_id long, text string") for i, t in enumerate(texts)]  # each read by a task of its own
    docs = apart[0]
    for row in apart[1:]:
        docs = docs.union(row)
    got = repeated_passages.remove_repeated(docs).orderBy("doc_id").collect()
    assert [(r.n_removed, r.kept) for r in got] == [(0, one), (0, other), (13, ""), (13, ""), (13, "more after")]


def test_near_duplicates(docs, rows, empty):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, t, *_ in rows:
        w = WORD.findall((t or "").translate(lower))
        sets.append({tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least: dict[int, int] = {}
    for (i, *_), g in zip(rows, group):
        if i is not None:
            least[g] = min(least.get(g, i), i)
    want = [(i, len(s), least.get(g), i == least.get(g)) for (i, *_), s, g in zip(rows, sets, group)]
    same(near_duplicates.near_duplicates(docs, words=4).select("doc_id", "n_shingles", "component_id", "kept").collect(), want)
    kept = near_duplicates.deduplicate(docs, words=4)
    assert kept.columns == docs.columns
    assert kept.where(F.col("text").rlike(r"\S")).count() == len({g for g, s in zip(group, sets) if s})
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_token_counts_and_bpe_equal_the_libraries(docs, rows, empty):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    model, vocabulary = os.path.join(folder, "piece_bpe_32k.model"), os.path.join(folder, "byte_bpe_50k.json")
    pieces, plain = sentencepiece.SentencePieceProcessor(model_file=model), Tokenizer.from_file(vocabulary)
    same(token_counts.count_tokens(docs, model, limit=100).collect(), [
        (i, len((t or "").encode()), n := len(pieces.encode(t or "")), n > 100) for i, t, *_ in rows])
    want = []
    for i, t, *_ in rows:
        ids = plain.encode(t or "", add_special_tokens=False).ids
        want.append((i, len(ids), bytearray(np.array(ids, "<u4").tobytes()), plain.decode(ids, skip_special_tokens=False)))
    same(bpe.encode_documents(docs, vocabulary).select("doc_id", "n_tokens", "ids", "decoded").collect(), want)
    assert token_counts.count_tokens(empty, model).count() == bpe.encode_documents(empty, vocabulary).count() == 0


def test_bpe_joins_are_exact_on_awkward_text():
    """Random strings of separators, special strings and letters, made up for this test."""
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    codec, plain, rng = bpe.ChunkCodec(spec, mean=16), Tokenizer.from_str(spec), random.Random(2)
    parts = [" ", "  ", "\n", "the", "é", "<|endoftext|>", "'s", "23", "\t", "　", "\x00", "😀", "...", "\xa0", "\x1c", "\x85"]
    for text in ["".join(rng.choices(parts, k=rng.randint(0, 300))) for _ in range(400)] + ["a" * 20_000, " " * 20_000]:
        ids = codec.encode(np.frombuffer(text.encode(), np.uint8))
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def test_personal_data(spark, empty):
    """All values are made up; the texts mix broken and whole ones."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c.isdigit()]
        odd = [x * 2 - 9 * (x > 4) if i % 2 else x for i, x in enumerate(reversed(digits))]
        return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")),
                "card": 12 <= len(digits) <= 19 and sum(odd) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    rng = random.Random(3)
    parts = ["a", "b1", "@", "@x.com", ".", "..", "_", "+", "+1", "-", " ", "4111111111111111", "12", "255", "300", ".1.2.3", "(5", "é", "😀", "\n", "4111 1111 1111 1111"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 50))) for _ in range(500)] + ["1" * 20_000, "a" * 20_000, "+1" + "-" * 20_000, "", None]
    want = []
    for i, t in enumerate(texts):
        found = sorted((m.start(), n, m.end(), k) for n, (k, p) in enumerate(patterns.items()) for m in re.finditer(p, t or "") if holds(k, m.group()))
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in found).encode()).hexdigest()
        want.append((i, *[sum(f[3] == k for f in found) for k in patterns], digest))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    same(pii.find_personal_data(df).drop("spans").collect(), want)
    assert pii.find_personal_data(empty).count() == 0


def test_redaction_finds_what_has_no_sure_rule(spark):
    """Invented credentials and people."""
    texts = [
        (1, 'token = "b7852d4e73166f43a80132626729b5fa5141a7a6" end', "x"), (2, "write to jo (at) example (dot) com or Dr. Anna Smith", "y"),
        (3, "mail é jo.81@mail.example.com, call +1 (202) 555-0101.", "z"), (4, None, None), (5, "internationalisation of misunderstandings", "w")]
    clean = pii.redact(spark.createDataFrame(texts, "doc_id long, text string, value string"))
    assert clean.columns == ["doc_id", "text", "value"]
    assert [r.text for r in clean.orderBy("doc_id").collect()] == [
        'token = "[SECRET]" end', "write to [CONTACT] or [NAME]", "mail é [EMAIL], call [PHONE].", None, texts[4][1]]


def test_long_secrets_are_redacted_whole(spark):
    """Keys made up at random for this test, some of them longer than any usual token."""
    rng = random.Random(8)
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(base64 + more, k=n)) for n, more in ((40, ""), (600, ""), (1600, "+/"), (30_000, "+/"))]
    texts = [(i, f'token = "{k}" end') for i, k in enumerate([*keys, "/" + keys[2]])] + [(9, "a" + "-" * 30_000), (10, "-" * 30_000)]
    clean = {r.doc_id: r.text for r in pii.redact(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [clean[i] for i in range(5)] == ['token = "[SECRET]" end'] * 5
    assert clean[9] == texts[-2][1] and clean[10] == texts[-1][1]


def test_fingerprints(docs, rows, empty, spark):
    got = fingerprints.fingerprint_documents(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got if r.doc_id is not None and r.doc_id not in (3, 5)}
    text = {i: t or "" for i, t, *_ in rows}
    for i in [x for x in by_id if x + 1 in by_id]:
        half = len(text[i]) // 2
        edited = text[i][: len(text[i]) - half] + text[i + 1][:half]
        assert by_id[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    same_text = defaultdict(set)
    for i, r in by_id.items():
        same_text[text[i]].add(r.fingerprint)
    assert all(len(v) == 1 for v in same_text.values())
    assert fingerprints.fingerprint_documents(empty).count() == 0

    # Two texts that share seven words share a hash, wherever the words stand.
    shared = "one two three four five six seven"
    pair = spark.createDataFrame([(1, f"a b c {shared} d"), (2, f"{shared} x y z u v w")], "doc_id long, text string")
    assert all(r.near_next > 0 for r in fingerprints.fingerprint_documents(pair).collect())


def test_mixing(docs, rows, empty):
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    same([(r.doc_id, r.size, r.source) for r in got], [(i, len(WORD.findall(t or "")), s) for i, t, s, *_ in rows])
    sizes: Counter = Counter()
    for r in got:
        sizes[r.source] += r.size
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight, total, full = {s: 1.0 + n % 3 for n, s in enumerate(order)}, sum(sizes.values()), set()
    while True:
        share = (total - sum(3 * sizes[s] for s in full)) / sum(weight[s] for s in order if s not in full)
        above = {s for s in order if s not in full and weight[s] * share > 3 * sizes[s]}
        if not above:
            break
        full |= above
    for s in order:
        own = [r for r in got if r.source == s]
        target = 3 * sizes[s] if s in full else weight[s] * share
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.size * r.copies for r in own) - target) <= max(r.size for r in own) / 2 + 1
        assert max(r.copies for r in own) <= 3
    same(mixing.mix_sources(docs.repartition(2)).collect(), [tuple(r) for r in got])
    taken = sum(r.copies for r in got)
    assert mixing.mixed_documents(docs).count() == taken
    assert mixing.mix_sources(empty).count() == 0


def test_sharding(docs, rows, empty):
    got = sharding.shard_documents(docs, shards=6).collect()
    same([(r.doc_id, r.size) for r in got], [(i, len((t or "").encode()) + 8) for i, t, *_ in rows])
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(6)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    homes = defaultdict(set)
    for r in got:
        homes[r.text_crc32].add(r.shard)
    assert all(len(h) == 1 for h in homes.values())
    assert sharding.shard_documents(empty).count() == 0


def test_sharding_keeps_groups_whole_while_there_is_room(spark):
    """Made-up texts: one on a third of all rows, then groups of five on nine rows in ten."""
    hot = [(i, "hot" if i % 3 == 0 else f"pair {i // 6} {i % 3}") for i in range(2400)]
    fives = [(i, f"five {i // 5}" if i < 2160 else f"single {i}") for i in range(2400)]
    for texts, most in ((hot, 8), (fives, 1)):
        got = sharding.shard_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
        homes, text = defaultdict(set), dict(texts)
        for r in got:
            homes[text[r.doc_id]].add(r.shard)
        assert set(Counter(r.shard for r in got).values()) == {100}
        assert len({(r.shard, r.slot) for r in got}) == 2400 and max(r.slot for r in got) == 99
        assert max(map(len, homes.values())) == most
        assert sum(len(h) > 1 for h in homes.values()) == (most > 1)


def test_jobs_run_over_landed_tables(spark, data_dir):
    n = read_table(spark, data_dir, "documents").count()
    for job in (sharding.document_shards, mixing.document_mix, near_duplicates.document_near_duplicates, fingerprints.document_fingerprints,
                token_counts.document_token_counts, bpe.document_bpe_digests, repeated_passages.document_passages_removed, pii.document_personal_data):
        assert job(spark, data_dir).count() == n
