"""Column expressions on small rows built here, including odd values."""

from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from ledgerline.functions.formatting import iso_second, plain_decimal
from ledgerline.functions.money import line_total, ratio_half_even, to_amount
from ledgerline.functions.parsing import parse_iso_date, parse_number, parse_utc_timestamp
from ledgerline.functions.text import is_blank, missing_to_empty, strip


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_number_accepts_only_finite_ascii_literals(spark):
    good = {"12": Decimal(12), " -3.5 ": Decimal("-3.5"), ".5": Decimal("0.5"), "1e3": Decimal(1000),
            "2.5E-1": Decimal("0.25"), "7.": Decimal(7)}
    bad = ["inf", "NaN", "-nan", "1,200.00", "abc", "", "３", "1e", "--1", None, "n/a", "1d"]
    df = one_col(spark, list(good) + bad).select("v", parse_number("v").alias("n"))
    got = {r.v: r.n for r in df.collect()}
    for k, v in good.items():
        assert got[k] == v, k
    for k in bad:
        assert got[k] is None, k


def test_parse_utc_timestamp(spark):
    cases = {
        "2026-01-01T10:00:00Z": "2026-01-01T10:00:00Z",
        "2026-01-01 10:00:00": "2026-01-01T10:00:00Z",
        "2026-01-01T19:00:00+09:00": "2026-01-01T10:00:00Z",
        "2026-01-01T10:00:00.987654321Z": "2026-01-01T10:00:00Z",
        "2026-01-01T10:00:00.5-01:30": "2026-01-01T11:30:00Z",
        "10:00:00": None,
        "1767261600": None,
        "bad-time": None,
        "2026-02-30T10:00:00Z": None,
        " 2026-01-01T10:00:00Z": None,
        None: None,
    }
    df = one_col(spark, list(cases)).select("v", iso_second(parse_utc_timestamp("v")).alias("t"))
    got = {r.v: r.t for r in df.collect()}
    assert got == cases


def test_iso_date_requires_real_day(spark):
    df = one_col(spark, ["2025-01-31", "2025-02-29", "2024-02-29", "2025/01/01", "2025-1-1", " 2025-01-01"])
    got = [r.d for r in df.select(parse_iso_date("v").cast("string").alias("d")).collect()]
    assert got == ["2025-01-31", None, "2024-02-29", None, None, None]


def test_unicode_strip_and_blank(spark):
    # Made-up values with tabs, no-break and ideographic spaces.
    vals = ["　 ab\t", " ", "  ", "a b", None, ""]
    df = one_col(spark, vals).select(strip("v").alias("s"), is_blank("v").alias("b"),
                                     missing_to_empty("v").alias("m"))
    rows = df.collect()
    assert [r.s for r in rows] == ["ab", "", "", "a b", None, ""]
    assert [r.b for r in rows] == [False, True, True, False, True, True]
    assert rows[4].m == ""


def test_missing_tokens_only_exact(spark):
    df = one_col(spark, ["NA", " NA ", "null", "<NA>", "none"]).select(missing_to_empty("v").alias("m"))
    assert [r.m for r in df.collect()] == ["", " NA ", "", "", "none"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 5000)), min_size=1, max_size=30))
def test_ratio_half_even_is_exact(spark, pairs):
    df = spark.createDataFrame([(Decimal(a).scaleb(-4), n) for a, n in pairs], "s decimal(20,4), n bigint")
    got = [r.r for r in df.select(ratio_half_even("s", "n").alias("r")).collect()]
    want = [(Decimal(a).scaleb(-4) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN) for a, n in pairs]
    assert got == want


def test_ratio_half_even_ties_and_zero(spark):
    df = spark.createDataFrame([(Decimal("0.0250"), 1), (Decimal("0.0350"), 1), (Decimal("1"), 0),
                                (Decimal("-0.0250"), 1)], "s decimal(20,4), n bigint")
    got = [r.r for r in df.select(ratio_half_even("s", "n").alias("r")).collect()]
    assert got == [Decimal("0.02"), Decimal("0.04"), None, Decimal("-0.02")]


def test_line_total_exact_and_rounding_half_even(spark):
    df = spark.createDataFrame([(3, 0.335), (1, 2.675), (None, 1.0), (2, None)], "q bigint, p double")
    got = [r.t for r in df.select(to_amount(line_total("q", "p")).alias("t")).collect()]
    assert got == [1.0, 2.68, None, None]


def test_plain_decimal(spark):
    df = spark.createDataFrame([(Decimal("25.00"),), (Decimal("10.50"),), (Decimal("100.00"),), (Decimal("0.05"),)],
                               "v decimal(38,2)")
    assert [r.t for r in df.select(plain_decimal("v").alias("t")).collect()] == ["25", "10.5", "100", "0.05"]


def test_report_totals_from_one_scan_match_direct_sections(spark):
    from ledgerline.plans import sales

    # Made-up sales lines with null keys, repeats and a zero quantity.
    rows = [("2025-01-01", "Mug", "Home", 2, 1.25), ("2025-01-01", "Mug", "Home", 2, 1.25),
            (None, "Tea", "Food", 1, 3.0), ("2025-01-02", None, None, 0, 9.0), ("2025-01-02", "Pen", None, 3, None)]
    lines = sales.sales_lines(spark.createDataFrame(rows, sales.SALES_SCHEMA))
    totals = sales.sales_totals(lines)
    for fn in (sales.daily_sales, sales.category_sales, sales.top_products, sales.kpi_summary,
               sales.chart_series, sales.section_table, sales.sales_insights):
        assert fn(totals).collect() == fn(lines).collect(), fn.__name__
