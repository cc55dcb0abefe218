"""Hand-worked edge cases of the cleaning rules, one small DataFrame each."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import codes, dates, money, text
from strata.operators import cleanse, joins, quality


def col_values(df, col):
    """Values of one column (by name or position), in row order."""
    return [r[col] for r in df.collect()]


def test_amount_and_price_repair(spark):
    # (amount, quantity, price) -> (new amount, new price)
    cases = [
        ((40, 2, 20), (40, 20)), ((None, 2, 20), (40, 20)), ((-40, 2, 20), (40, 20)),
        ((41, 2, 20), (40, 20)), ((40, 2, -20), (40, 20)), ((50, 3, None), (50, 16)),
        ((50, 2, 0), (0, 25)), ((None, 2, -20), (40, None)), ((50, 0, None), (50, None)),
        ((-7, 2, None), (None, -3)), ((50, None, 20), (50, 20)),
    ]
    df = spark.createDataFrame([(i, *c) for i, (c, _) in enumerate(cases)], "i int, s int, q int, p int")
    out = cleanse.repair_amount_and_price(df, "s", "q", "p").orderBy("i").collect()
    assert [(r.s, r.p) for r in out] == [want for _, want in cases]


def test_repair_overflow_fails(spark):
    df = spark.createDataFrame([(None, 2**30, 4)], "s int, q int, p int")
    try:
        cleanse.repair_amount_and_price(df, "s", "q", "p").collect()
    except Exception as exc:
        assert "overflow" in str(exc)
    else:
        raise AssertionError("an overflowing amount must fail the load")


def test_decode_code_lists(spark):
    df = spark.createDataFrame([(" f ",), ("Female",), (None,), (" male",), (" ",), ("M\r",)], "v string")
    crm = col_values(df.select(codes.decode(F.col("v"), codes.CRM_GENDER, codes.CRM_GENDER_UNKNOWN)), 0)
    erp = col_values(df.select(codes.decode(F.col("v"), codes.ERP_GENDER, codes.ERP_GENDER_UNKNOWN)), 0)
    assert crm == ["Female", "N/A", "N/A", "N/A", "N/A", "N/A"]
    assert erp == ["Female", "Female", "n/a", "Male", "n/a", "n/a"]


def test_standardize_country(spark):
    df = spark.createDataFrame([(" usa ",), (" ",), (None,), ("Peru ",), ("de",), ("Côte\r",)], "v string")
    got = col_values(df.select(codes.standardize(F.col("v"), codes.COUNTRY_ALIASES, codes.COUNTRY_BLANK)), 0)
    assert got == ["United States", "N/A", "N/A", "Peru", "Germany", "Côte\r"]


def test_split_composite_key(spark):
    df = spark.createDataFrame([("XX-YY-P-17",), ("XX-YY",), (None,)], "k string")
    out = cleanse.split_composite_key(df, "k", "cat", "rest").collect()
    assert [(r.cat, r.rest) for r in out] == [("XX_YY", "P-17"), ("XX_YY", ""), (None, None)]


def test_parse_int_dates(spark):
    df = spark.createDataFrame([(20240229,), (0,), (2024011,), (20230231,), (None,)], "d int")
    assert col_values(df.select(dates.parse_yyyymmdd(F.col("d"))), 0) == [dt.date(2024, 2, 29), None, None, None, None]


def test_strip_prefix_and_separators(spark):
    df = spark.createDataFrame([("NASCU1",), ("nasCU1",), ("CUNAS1",), ("NASNAS1",), (None,)], "k string")
    assert col_values(df.select(text.strip_prefix_ci(F.col("k"), "NAS")), 0) == ["CU1", "CU1", "CUNAS1", "NAS1", None]
    df = spark.createDataFrame([("KN-1-2",), ("kn-3\r",)], "k string")
    assert col_values(df.select(text.remove_chars(F.col("k"), "-")), 0) == ["KN12", "kn3\r"]


def test_null_future_dates(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 2),), (dt.date(1915, 6, 1),)], "d date")
    got = col_values(df.select(dates.null_after(F.col("d"), "2025-01-01 00:00:00")), 0)
    assert got == [dt.date(2025, 1, 1), None, dt.date(1915, 6, 1)]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("N/A", "Female"), ("N/A", None), (None, "n/a")], "a string, b string")
    assert col_values(cleanse.prefer_source(df, "g", ["a", "b"]), "g") == ["Male", "Female", "n/a", "n/a"]


def test_trim_keeps_other_whitespace(spark):
    df = spark.createDataFrame([("  a  b\t ",), ("\ra ",), ("a ",)], "v string")
    assert col_values(df.select(text.trim_spaces(F.col("v"))), 0) == ["a  b\t", "\ra", "a "]


def test_untrimmed_rows(spark):
    df = spark.createDataFrame([(" a",), ("a ",), ("a",), (None,), ("a ",), ("a  b",)], "v string")
    assert col_values(quality.untrimmed_rows(df, ["v"]), "v") == [" a", "a "]


def test_out_of_range_dates(spark):
    df = spark.createDataFrame([(dt.date(1923, 12, 31),), (dt.date(1924, 1, 1),), (None,), (dt.date(2025, 1, 1),)], "d date")
    out = quality.out_of_range_dates(df, "d", "1924-01-01", dates.as_of_date("2025-01-01 00:00:00"))
    assert col_values(out, "d") == [dt.date(1923, 12, 31)]


def test_missing_references_ignores_null_parents(spark):
    child = spark.createDataFrame([("A",), ("B",), (None,), ("a ",)], "k string")
    parent = spark.createDataFrame([("A",), (None,)], "id string")
    assert col_values(joins.missing_references(child, "k", parent, "id"), "k") == ["B"]


def test_key_violations_null_rules(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    always = {(r.k, r.duplicate_count) for r in quality.key_violations(df, ["k"], "always").collect()}
    repeated = {(r.k, r.duplicate_count) for r in quality.key_violations(df, ["k"], "repeated").collect()}
    assert always == {(1, 2), (None, 1)} and repeated == {(1, 2)}


def test_inconsistent_amounts_use_no_absolute_value(spark):
    df = spark.createDataFrame([(40, 2, 20), (40, 2, -20), (0, 1, 0), (40, 2, 20)], "s int, q int, p int")
    got = [tuple(r) for r in quality.inconsistent_amounts(df, "s", "q", "p").collect()]
    assert got == [(0, 1, 0), (40, 2, -20)]


def test_completed_years(spark):
    df = spark.createDataFrame([(dt.date(1995, 1, 1),), (dt.date(1995, 1, 2),), (dt.date(2000, 2, 29),)], "b date")
    got = col_values(df.select(dates.completed_years(F.col("b"), F.lit("2025-01-01").cast("date"))), 0)
    assert got == [30, 29, 24]


def test_money_disagrees_null(spark):
    df = spark.createDataFrame([(10, 1, None), (10, 1, 10)], "s int, q int, p int")
    got = col_values(df.select(money.disagrees(F.col("s"), F.col("q"), F.col("p"))), 0)
    assert got == [True, False]


def test_iso_dates_never_raise(spark):
    from strata.functions.dates import parse_iso_date

    df = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), ("abcd-ef-gh",), ("2024-13-01",), (None,), ("",)],
                               "t string")
    assert col_values(df.select(parse_iso_date(F.col("t"))), 0) == [dt.date(2024, 2, 29), None, None, None, None, None]
