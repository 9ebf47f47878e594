"""Jobs without a fixed SQL answer, checked against brute-force Python, bounds and round trips."""

from __future__ import annotations

import collections
import math
import re

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import duck_for
from curato.functions.text import csv_fields
from curato.plans import customers as C
from curato.plans import statements as S
from curato.plans import transactions as T
from curato.plans.inputs import current_transactions, good_customers, customer_lines, transaction_feed


def test_global_sequence_numbers_every_dated_row(spark, data_dir):
    got = T.txn_global_sequence(spark, data_dir)
    want = duck_for(data_dir).execute(T.TXN_GLOBAL_SEQUENCE_SQL)
    assert_same_rows([tuple(r) for r in got.collect()], want.fetchall())


def test_global_sequence_is_independent_of_partition_count(spark, data_dir):
    from curato.operators.windows import row_number_global

    df = transaction_feed(spark, data_dir).where(F.col("amt").isNotNull())
    order = [F.col("amt"), F.col("landed_at"), F.col("src_file"), F.col("txnid")]
    a = {tuple(r) for r in row_number_global(df, order, num_partitions=3).select("sno", "amt").collect()}
    b = {tuple(r) for r in row_number_global(df, order, num_partitions=11).select("sno", "amt").collect()}
    assert a == b
    snos = sorted(s for s, _ in a)
    assert snos == list(range(1, len(snos) + 1))


def test_sample_is_bernoulli_and_repeatable(spark, data_dir):
    n = transaction_feed(spark, data_dir).count()
    first = T.txn_sample(spark, data_dir)
    k = first.count()
    assert abs(k - 0.2 * n) <= 4 * math.sqrt(0.16 * n)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, T.txn_sample(spark, data_dir).collect()), key=str)
    full = collections.Counter(map(tuple, transaction_feed(spark, data_dir).collect()))
    for row, c in collections.Counter(map(tuple, first.collect())).items():
        assert c <= full[row]


def test_quantiles_within_rank_error(spark, data_dir):
    amts = sorted(
        r[0] for r in current_transactions(transaction_feed(spark, data_dir)).select("amt").collect() if r[0] is not None
    )
    n = len(amts)
    for p, v in T.txn_amount_quantiles(spark, data_dir).collect():
        ranks = [i + 1 for i, a in enumerate(amts) if a == v]
        assert ranks, f"{v} is not one of the amounts"
        assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)


def test_frequent_items_have_no_false_negatives(spark, data_dir):
    good = good_customers(customer_lines(spark, data_dir)).collect()
    n = len(good)

    def band(a):
        return None if a is None else "Children" if a < 13 else "Teen" if a < 19 else "Adults"

    truth = set()
    for col, values in (("profession", [r["prof"] for r in good]), ("agegroup", [band(r["age"]) for r in good])):
        for v, c in collections.Counter(values).items():
            if v is not None and c > 0.4 * n:
                truth.add((col, v))
    got = {tuple(r) for r in C.customer_frequent_items(spark, data_dir).collect()}
    assert truth <= got


def _py_csv_fields(line: str) -> list[str]:
    out, i = [], 0
    s = "," + line
    pat = re.compile(r',("(?:[^"]|"")*"(?=,|$)|[^,]*)')
    for m in pat.finditer(s):
        f = m.group(1)
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


@pytest.mark.parametrize(
    "line",
    [
        "",
        ",,,,",
        "a,b,,c",
        ",x",
        '4000360,Darpadar,"Rosha, Jr",41,Teacher',
        'a,"b""c",d',
        '"ab"cd,e',
        'x,"unterminated,y',
        "trailing,",
    ],
)
def test_csv_fields_match_a_plain_python_splitter(spark, line):
    # made-up lines covering quoting corner cases
    got = spark.createDataFrame([(line,)], "v string").select(csv_fields(F.col("v"))).first()[0]
    assert got == _py_csv_fields(line)


def test_quarantine_accounts_for_every_line(spark, data_dir):
    out = C.customer_quarantine_load(spark, data_dir, quarantine_path=None)
    good = out.count()
    lines = customer_lines(spark, data_dir)
    total = lines.count()
    empty = lines.where(F.col("value") == "").count()
    malformed = total - good - empty
    assert good == good_customers(lines).count()
    assert malformed >= 0


def test_failfast_raises_on_malformed_and_passes_clean_input(spark, data_dir, tmp_path):
    with pytest.raises(Exception):
        C.customer_read_failfast(spark, data_dir).count()
    # made-up clean customer lines: every line well-formed, one empty line
    rows = [(1, "f.csv", 1, "4000001,Ana,Lee,30,Nurse"), (2, "f.csv", 2, ""), (3, "f.csv", 3, '4000002,Bo,"Kim, Jr",,')]
    spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string").write.parquet(
        str(tmp_path / "cust_lines.parquet")
    )
    got = sorted(tuple(r) for r in C.customer_read_failfast(spark, str(tmp_path)).collect())
    assert got == [(1, 4000001, "Ana", "Lee", 30, "Nurse"), (3, 4000002, "Bo", "Kim, Jr", None, None)]


def _wallet_rows(text: str):
    """Plain-Python restatement of the page classifier (first rule wins, last line wins)."""
    fields = {}
    for line in text.split("\n"):
        t = line.strip()
        if re.search(r"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2,4}", line):
            fields["txn_date"] = t
        elif "Transaction ID" in line:
            fields["transaction_id"] = t
        elif "UTR No." in line:
            fields["utr"] = t
        elif "Transfer to" in line or "Received from" in line:
            fields["details"] = t
        elif "Paid by" in line or re.search(r"(?<![A-Za-z0-9_])to(?![A-Za-z0-9_])", line):
            fields["bank"] = t
        elif "DEBIT" in line or "CREDIT" in line:
            parts = t.split()
            fields["txn_type"], fields["amount"] = parts[0], parts[-1]
    return fields


def test_wallet_extract_matches_python(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/wallet_pages.parquet").collect()
    cols = ("txn_date", "transaction_id", "utr", "bank", "txn_type", "amount", "details")
    want = []
    for p in pages:
        f = _wallet_rows(p["text"])
        if f:
            want.append((p["page_id"], p["doc_id"], p["page_no"], *[f.get(c) for c in cols]))
    got = S.wallet_statement_extract(spark, data_dir)
    assert_same_rows([tuple(r) for r in got.collect()], want)


def test_wallet_monthly_totals_match_python(spark, data_dir):
    import datetime as dt
    import decimal

    pages = spark.read.parquet(f"{data_dir}/wallet_pages.parquet").collect()
    totals = collections.defaultdict(lambda: [decimal.Decimal(0), decimal.Decimal(0), 0])
    for p in pages:
        date_line = kind_line = None
        for line in p["text"].split("\n"):
            if re.search(r"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2,4}", line):
                date_line = line
            if "DEBIT" in line or "CREDIT" in line:
                kind_line = line
        if date_line is None or kind_line is None:
            continue
        m = re.search(r"([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2,4})", date_line)
        y = m.group(3)
        try:
            day = dt.datetime.strptime(f"{m.group(1)}-{m.group(2)}-{('20' + y) if len(y) == 2 else y}", "%d-%b-%Y")
        except ValueError:
            continue
        if len(y) == 3:
            continue
        parts = kind_line.split()
        amt = parts[-1].replace("₹", "").replace(",", "")
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", amt):
            continue
        key = (p["doc_id"], day.strftime("%Y-%m"))
        if parts[0] == "DEBIT":
            totals[key][0] += decimal.Decimal(amt)
        elif parts[0] == "CREDIT":
            totals[key][1] += decimal.Decimal(amt)
        totals[key][2] += 1
    want = [(k[0], k[1], v[0], v[1], v[2]) for k, v in totals.items()]
    got = S.wallet_monthly_totals(spark, data_dir)
    assert_same_rows([tuple(r) for r in got.collect()], want)


def test_top_keywords_match_python(spark, data_dir):
    stops = set(S.english_stop_words())
    rows = spark.read.parquet(f"{data_dir}/bank_stmt.parquet").where("row_no > 1").collect()
    per_file = collections.defaultdict(collections.Counter)
    for r in rows:
        d = r["details"]
        d = "nan" if d is None or d == "" else re.sub(r"[^A-Za-z0-9\s]", "", d)
        for t in re.findall(r"\w{2,}", d.lower()):
            if t not in stops:
                per_file[r["file_name"]][t] += 1
    want = []
    for f, c in per_file.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        want += [(f, i + 1, t, n) for i, (t, n) in enumerate(ranked)]
    got = S.statement_top_keywords(spark, data_dir)
    assert_same_rows([tuple(r) for r in got.collect()], want)
