"""Randomised batches of values checked against plain-Python models of the same rules."""

import datetime as dt
import random

from pyspark.sql import functions as F

from strata.functions import codes, dates, money, text
from strata.schemas import RAW
from strata.sources import extract


def model_date(n):
    if n is None or len(str(n)) != 8:
        return None
    try:
        return dt.datetime.strptime(str(n), "%Y%m%d").date()
    except ValueError:
        return None


def trunc_div(a, b):
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def model_repair(s, q, p):
    expected = None if q is None or p is None else q * abs(p)
    amount = expected if (s is None or s <= 0 or (expected is not None and s != expected)) else s
    if p is not None and p > 0:
        price = p
    elif s is None or q is None or q == 0:
        price = None
    else:
        price = trunc_div(s, q)
    return amount, price


def test_int_dates_match_model(spark):
    rng = random.Random(11)
    values = [None, 0, 20240229, 20230229, 19000229, 20000229, 99991231, 10000101, -2024010, 2024011]
    for _ in range(3000):
        values.append(rng.choice([
            rng.randrange(10_000_000, 100_000_000),
            rng.randrange(1900, 2100) * 10000 + rng.randrange(0, 14) * 100 + rng.randrange(0, 33),
            rng.randrange(-10**9, 10**9),
        ]))
    df = spark.createDataFrame([(v,) for v in values], "d int")
    got = [r[0] for r in df.select(dates.parse_yyyymmdd(F.col("d"))).collect()]
    assert got == [model_date(v) for v in values]


def test_repair_matches_model(spark):
    rng = random.Random(12)
    pick = lambda: rng.choice([None, 0, rng.randrange(-50, 50), rng.randrange(1, 5000)])
    rows = [(pick(), pick(), pick()) for _ in range(4000)]
    df = spark.createDataFrame(rows, "s int, q int, p int")
    a, q, p = F.col("s"), F.col("q"), F.col("p")
    got = [tuple(r) for r in df.select(money.repaired_amount(a, q, p), money.repaired_price(a, q, p)).collect()]
    assert got == [model_repair(*r) for r in rows]


def test_code_lists_match_model(spark):
    # Made-up code values glued from fragments, padding and control characters.
    rng = random.Random(13)
    pieces = ["f", "F", "m", "M", "male", "FEMALE", "de", "Us", "usa", "x", "", " ", "\r", "\t", "é"]
    values = [None] + ["".join(rng.choice(pieces) for _ in range(rng.randrange(0, 4))) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    c = F.col("v")
    got = [tuple(r) for r in df.select(
        codes.decode(c, codes.ERP_GENDER, codes.ERP_GENDER_UNKNOWN),
        codes.standardize(c, codes.COUNTRY_ALIASES, codes.COUNTRY_BLANK),
        text.strip_prefix_ci(c, "NAS"),
    ).collect()]

    def model(v):
        code = None if v is None else v.strip(" ").upper()
        gender = codes.ERP_GENDER.get(code, codes.ERP_GENDER_UNKNOWN) if code is not None else "n/a"
        trimmed = None if v is None else v.strip(" ")
        country = "N/A" if not trimmed else codes.COUNTRY_ALIASES.get(trimmed.upper(), trimmed)
        stripped = None if v is None else (v[3:] if v[:3].lower() == "nas" else v)
        return gender, country, stripped

    assert got == [model(v) for v in values]


def model_valid(line, schema):
    parts = line.split(",")
    if len(parts) != len(schema.fields):
        return False
    for part, f in zip(parts, schema.fields):
        if part == "":
            continue
        kind = f.dataType.simpleString()
        if kind in ("bigint", "int"):
            body = part[1:] if part.startswith("-") else part
            if not (body.isascii() and body.isdigit()):
                return False
            bound = 2**63 if kind == "bigint" else 2**31
            if not -bound <= int(part) < bound:
                return False
        elif kind in ("date", "timestamp_ntz"):
            ok = len(part) == 10 and part[4] == "-" and part[7] == "-" and (part[:4] + part[5:7] + part[8:]).isdigit()
            if not ok or model_date(int(part[:4] + part[5:7] + part[8:])) is None:
                return False
        elif len(part) > 50:
            return False
    return True


def test_extract_validation_matches_model(spark):
    # Made-up, deliberately malformed extract lines: wrong field counts, signs, padding, quotes, overflow.
    rng = random.Random(14)
    fields = ["", "12", "-7", "+3", " 4", "2147483648", "9223372036854775808", "2024-02-29", "2023-02-29",
              "2024-2-01", "abc", "x" * 51, "\"q\"", "3\r", "2024-01-01\r"]
    lines = []
    for i in range(3000):
        table = rng.choice(list(RAW))
        n = len(RAW[table].fields) + rng.choice([0, 0, 0, -1, 1])
        lines.append((table, ",".join(rng.choice(fields) for _ in range(max(n, 1)))))
    for table in RAW:
        subset = [(f"{extract.EXTRACT_PREFIX[table]}.csv", i + 2, line) for i, (t, line) in enumerate(lines) if t == table]
        df = spark.createDataFrame(subset, "file_name string, line_no bigint, line string")
        got = {r.line_no: r._valid for r in extract.classify_lines(df, RAW[table]).collect()}
        assert got == {n: model_valid(line, RAW[table]) for _, n, line in subset if line != ""}, table
