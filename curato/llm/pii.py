"""Personal data in whole texts: fixed rules, and spans found by weak supervision.

E-mail and IP addresses, payment cards and phone numbers follow fixed rules. Further
candidates (written-out addresses, access keys, account numbers, titled names) have no sure
rule. Labelers vote on every candidate, yes, no or nothing: the shape of the value, lists of
known words, and the words around it. Expectation-maximisation over the counts of all vote
patterns estimates how far each labeler can be trusted, and a linear classifier learns from
its verdicts, together with plain traits of the value, which candidates to report.

Everything runs as SQL expressions; texts are read once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.llm.staging import staged
from curato.session import read_table

#: Kinds with fixed rules, in the order in which spans that begin together are listed.
#: Runs are matched possessively and only from their beginning, so no text takes quadratic time.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.?\x20\p{Lu}\p{Ll}++(?:\x20\p{Lu}\p{Ll}++)?"
_WRITTEN = r"[A-Za-z0-9._-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,64}\x20?(?:[(\[]dot[)\]]|\.)\x20?[A-Za-z]{2,12}"
_IBAN = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?"
_SOCIAL = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
#: A whole run, however long, that holds a letter or digit.
_KEY = r"(?<![A-Za-z0-9_/+-])(?=[_/+-]*+[A-Za-z0-9])[A-Za-z0-9_/+-]{20,}+"
#: Candidates without a sure rule. None may begin inside a longer run of such characters.
LEARNED = {"contact": _WRITTEN, "name": _TITLE, "account": rf"{_IBAN}|{_SOCIAL}", "secret": _KEY}
_CANDIDATE = rf"\b(?:{'|'.join(p for k, p in LEARNED.items() if k != 'secret')})(?![A-Za-z0-9_/+-])|{_KEY}"
_KINDS = [*RULES, *LEARNED]

#: Words that announce personal data.
CUES = r"(?i)\b(?:e-?mail|mail|contact|reach|phone|tel|call|card|account|iban|ssn|social|key|token|secret|password|passwort|clave|cl[eé]|api|auth|bearer|name|dear|signed)\b"
_AGAINST = r"(?i)(?:https?:|www\.|/|\\|version|isbn|doi|figure|#)\s*$"
_LABELERS = 5


def running_sum(values: Column) -> Column:
    """Sums of all values before each one. Blocks of 500 keep the work on long arrays small."""
    zero = F.lit(0).cast("long")
    sums = lambda xs: F.slice(F.aggregate(
        xs, F.array(zero), lambda s, x: F.concat(s, F.array(F.element_at(s, -1) + x))), F.lit(1), F.size(xs))
    total = lambda xs: F.aggregate(xs, zero, lambda s, x: s + x)
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / 500).cast("int")), lambda b: F.slice(values, b * 500 + 1, 500))
    return F.flatten(F.zip_with(blocks, sums(F.transform(blocks, total)), lambda xs, s: F.transform(sums(xs), lambda x: x + s)))


def _holds(kind: str) -> Callable[[Column], Column]:
    """Whether a match of a fixed rule's pattern is one."""
    part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})?"
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    return {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(rf"^{part}(?:\.{part}){{3}}$"),
        "card": lambda s: F.length(digits(s)).between(12, 19) & F.call_function("luhn_check", digits(s)),
        "phone": lambda s: F.length(digits(s)).between(9, 15),
    }[kind]


def with_matches(df: DataFrame, text: Column, pattern: str, name: str, when: Column) -> DataFrame:
    """Add array `name` of all matches: start and end in code points, value, and up to 40
    characters on either side. Texts for which `when` is false surely have none."""
    df = df.withColumn("_in", F.when(when, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>")))
    df = df.withColumn("_out", F.when(F.size("_in") > 0, F.split(text, pattern, -1)))
    steps = F.zip_with(F.slice("_out", F.lit(1), F.size("_in")), "_in", lambda o, i: (F.length(o) + F.length(i)).cast("long"))
    df = df.withColumn("_at", F.when(F.size("_in") > 0, running_sum(steps)))
    parts = F.arrays_zip(
        F.col("_in").alias("v"), F.col("_at").alias("at"), F.slice("_out", F.lit(1), F.size("_in")).alias("l"), F.slice("_out", F.lit(2), F.size("_in")).alias("r"))
    spans = F.transform(parts, lambda p: F.struct(
        (p["at"] + F.length(p["l"])).alias("start"), (p["at"] + F.length(p["l"]) + F.length(p["v"])).alias("end"),
        p["v"].alias("value"), F.right(p["l"], F.lit(40)).alias("left"), F.left(p["r"], F.lit(40)).alias("right")))
    return df.withColumn(name, F.when(F.size("_in") > 0, spans)).drop("_in", "_out", "_at")


_NEEDS: dict[str, Callable[[Column], Column]] = {
    "email": lambda t: F.contains(t, F.lit("@")), "ip": lambda t: F.contains(t, F.lit(".")), "card": lambda t: F.lit(True), "phone": lambda t: F.contains(t, F.lit("+")),
}


def _span(kind: Callable[[Column], Column] | str) -> Callable[[Column], Column]:
    name = kind if callable(kind) else lambda _: F.lit(kind)
    return lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.lit(_KINDS), name(s)).cast("int").alias("order"), s["end"].alias("end"), name(s).alias("kind"))


def _kind_of(value: Column) -> Column:
    out = F.lit("secret")
    for kind in ("account", "name", "contact"):
        out = F.when(value.rlike(f"^(?:{LEARNED[kind]})$"), kind).otherwise(out)
    return out


def find_candidates(df: DataFrame, text: Column) -> DataFrame:
    """Add `base`, the spans under fixed rules in order, and `more`, the undecided candidates
    that overlap none of them, each with its kind, votes (1 yes, 2 no, 0 none) and traits."""
    df = df.withColumn("_text", F.coalesce(text, F.lit("")))
    for kind, pattern in RULES.items():
        df = with_matches(df, F.col("_text"), pattern, f"_{kind}", _NEEDS[kind](F.col("_text")))
    none = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>")
    base = [F.coalesce(F.transform(F.filter(f"_{k}", _holds(k)), _span(k)), none) for k in RULES]
    df = df.withColumn("base", F.array_sort(F.concat(*base))).drop(*[f"_{k}" for k in RULES])
    df = with_matches(df, F.col("_text"), _CANDIDATE, "_more", F.lit(True)).drop("_text")

    def judged(s: Column) -> Column:
        value, kind = s["value"], _kind_of(s["value"])
        vote = lambda yes, no: F.when(yes, 1).when(no, 2).otherwise(0)
        digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
        mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
        votes = F.array(
            vote((kind != "secret") | (mixed & (digits * 8 >= F.length(value))), (kind == "secret") & ~mixed),
            vote(value.rlike(r"(?i)^(?:sk|pk|ghp|gho|akia|eyj|xox)|^[0-9a-f]{32,}$|\b(?:com|org|net|edu)$") | (kind == "name"), value.rlike(r"^[\p{L}_/+-]+$") & (kind == "secret")),
            vote(s["left"].rlike(CUES), s["left"].rlike(_AGAINST)),
            vote(s["left"].rlike(r"[=:]\s*[\"']?$"), s["left"].rlike(r"[/\\]$") | value.startswith("/") | s["right"].rlike(r"^[/\\]")),
            vote((kind != "secret") | (F.length(value) >= 32), (kind == "secret") & value.rlike(r"(.)\1{5}")))
        traits = F.array(*[t.cast("int") for t in (mixed, F.length(value) >= 32, digits * 3 >= F.length(value))])
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), kind.alias("kind"), votes.alias("votes"), traits.alias("traits"))

    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return df.withColumn("more", F.transform(F.filter("_more", apart), judged)).drop("_more")


def estimate(patterns: dict[tuple[int, ...], float], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The chance of being personal data for each vote pattern, given how often each occurs.

    Labelers are taken as independent given the truth; each has its own rates of saying
    yes, no and nothing on true and on false candidates, found by expectation-maximisation
    from a start in which they are mostly right.
    """
    truth = {v: (1 + v.count(1)) / (2 + v.count(1) + v.count(2)) for v in patterns}
    for _ in range(rounds):
        weight = [sum(n * (t if side else 1 - t) for (v, n), t in zip(patterns.items(), truth.values())) for side in (0, 1)]
        rate = [[[
            (1 + (said == (1 if side else 2)) + sum(n * (truth[v] if side else 1 - truth[v]) for v, n in patterns.items() if v[i] == said)) / (4 + weight[side])
            for said in (0, 1, 2)] for i in range(_LABELERS)] for side in (0, 1)]
        odds = math.log((weight[1] + 1) / (weight[0] + 1))
        truth = {v: 1 / (1 + math.exp(-max(-30.0, min(30.0, odds + sum(math.log(rate[1][i][s] / rate[0][i][s]) for i, s in enumerate(v)))))) for v in patterns}
    return truth


def fit_classifier(rows: list[tuple[tuple[int, ...], tuple[int, ...], float]], rounds: int = 400) -> list[float]:
    """Weights of a logistic model over yes votes, no votes, traits and a constant.

    `rows` are (votes, traits, count), one per distinct pattern: at most 3^5 * 2^3 of them.
    """
    patterns: dict[tuple[int, ...], float] = {}
    for votes, _, n in rows:
        patterns[votes] = patterns.get(votes, 0.0) + n
    truth = estimate(patterns)
    data = [([*(float(v == 1) for v in votes), *(float(v == 2) for v in votes), *map(float, traits), 1.0], truth[votes], math.sqrt(n)) for votes, traits, n in rows]
    total = sum(n for *_, n in data) or 1.0
    weights = [1.0] * _LABELERS + [-1.0] * _LABELERS + [0.0] * 4
    for _ in range(rounds):
        slope = [0.01 * w / len(data) for w in weights] if data else [0.0] * len(weights)
        for x, y, n in data:
            miss = 1 / (1 + math.exp(-max(-30.0, min(30.0, sum(a * b for a, b in zip(weights, x)))))) - y
            for i, a in enumerate(x):
                slope[i] += a * miss * n / total
        weights = [w - s for w, s in zip(weights, slope)]
    return weights


def train(found: DataFrame) -> list[float]:
    """Fit the classifier on the vote patterns of all candidates in `found`; only their counts reach the driver."""
    votes = found.select(F.explode("more").alias("m")).groupBy("m.votes", "m.traits").count().collect()
    return fit_classifier(sorted((tuple(r["votes"]), tuple(r["traits"]), float(r["count"])) for r in votes))


def accepted(weights: list[float]) -> Callable[[Column], Column]:
    """The trained classifier as an expression on one candidate."""
    def decide(m: Column) -> Column:
        total = F.lit(weights[-1])
        for i in range(_LABELERS):
            total += F.when(m["votes"][i] == 1, weights[i]).when(m["votes"][i] == 2, weights[_LABELERS + i]).otherwise(0.0)
        for i in range(3):
            total += m["traits"][i] * weights[2 * _LABELERS + i]
        return total > 0
    return decide


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of `docs` its doc_id, the number of spans under each fixed rule, a digest of those
    spans, and all spans as `kind:start:end`, in code points with the end exclusive.

    A null text has no spans. Repeated rows stay repeated; other columns are not read.
    """
    found = staged(find_candidates(docs.select("doc_id", "text"), F.col("text")).select("doc_id", "base", "more"), "spans")
    more = F.transform(F.filter("more", accepted(train(found))), _span(lambda s: s["kind"]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    every = F.array_sort(F.concat("base", F.coalesce(more, F.slice("base", 1, 0))))
    return found.select("doc_id", *map(count, RULES), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(every).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """`docs` with every span of personal data in `text` replaced by its kind in brackets.

    Columns and rows stay as they are, null texts too.
    """
    names = docs.columns
    df = docs.toDF(*[f"own_{i}" for i in range(len(names))])
    text = f"own_{names.index('text')}"
    seen = staged(find_candidates(df.select(text), F.col(text)).select("more"), "spans")
    df = find_candidates(df, F.col(text))
    keep = F.filter("more", accepted(train(seen)))
    cut = F.array_sort(F.concat("base", F.coalesce(F.transform(keep, _span(lambda s: s["kind"])), F.slice("base", 1, 0))))
    df = df.withColumn("cut", cut)
    # Walk along the spans; one that begins before the last one ended only lengthens it.
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    step = lambda s, c: F.struct(F.greatest(s["at"], c["end"]).alias("at"), F.when(c["start"] < s["at"], s["parts"]).otherwise(F.concat(
        s["parts"], F.array(F.substring(text, (s["at"] + 1).cast("int"), (c["start"] - s["at"]).cast("int")), F.concat(F.lit("["), F.upper(c["kind"]), F.lit("]"))))).alias("parts"))
    done = F.aggregate("cut", start, step)
    df = df.withColumn("done", F.when(F.size("cut") > 0, done))
    tail = F.substring(text, (F.col("done.at") + 1).cast("int"), F.length(text))
    clean = F.when(F.col("done").isNotNull(), F.concat(F.array_join("done.parts", ""), tail)).otherwise(F.col(text))
    return df.select(*[(clean if n == "text" else F.col(f"own_{i}")).alias(n) for i, n in enumerate(names)])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
