"""Column functions for cleaning, checked on small rows built here, odd ones included."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedworks.functions import amounts, dates, text


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_bom_crlf_clean_and_repair(spark):
    rows = [(1, "\ufeffa,b\r"), (2, "\ufeffc\r"), (3, "d\r\r"), (4, "e")]
    df = spark.createDataFrame(rows, "line_no long, line string")
    clean = [r[0] for r in df.select(text.strip_bom_crlf("line", "line_no")).collect()]
    assert clean == ["a,b", "\ufeffc", "d\r", "e"]
    repair = [r[0] for r in df.select(text.strip_bom_crlf("line", mode="repair")).collect()]
    assert repair == ["a,b", "c", "d\r", "e"]


def test_blank_rows(spark):
    vals = ["", "  ", ",,,", " ,\t, ", '"",""', "a,,", "\u3000,"]
    got = one_col(spark, vals, text.is_blank_row)
    assert got == [True, True, True, True, False, False, True]


def test_trim_keeps_inner_space_and_is_idempotent(spark):
    vals = ["  a b \t", "\r\nx\n", "   ", None, "y"]
    once = one_col(spark, vals, text.trim_ws)
    assert once == ["a b", "x", "", None, "y"]
    assert one_col(spark, once, text.trim_ws) == once


def test_nullify_tokens_whole_cell_only(spark):
    vals = ["NULL", " n/a ", "None", "NIL", "none left", "", None, "nullify"]
    assert one_col(spark, vals, text.nullify_tokens) == [None, None, None, None, "none left",
                                                         "", None, "nullify"]


def test_normalize_phone(spark):
    vals = ["555-010-0505", "(555) 010-0423", "555.010.1234", "5550101234", "(555)010-1234",
            "+44-20-7946-0485", "555-0100", " 555-010-0505", None, ""]
    assert one_col(spark, vals, text.normalize_phone) == [
        "+15550100505", "+15550100423", "+15550101234", "+15550101234", "+15550101234",
        "+44-20-7946-0485", "555-0100", " 555-010-0505", None, ""]


def test_transliterate_ascii(spark):
    vals = ["José", "Łucja Đorđe", "Straße", "Æsir œuvre", "青柳", "naïve ø å ü ñ", None]
    assert one_col(spark, vals, text.transliterate_ascii) == [
        "Jose", "Lucja Dorde", "Strasse", "AEsir oeuvre", "??", "naive o a u n", None]


def test_us_dates(spark):
    vals = ["3/24/2024", "03/04/2024", "2/30/2024", "25/12/2024", "2024-03-01", " 3/1/2024",
            "3/1/24", None]
    assert one_col(spark, vals, dates.normalize_us_date) == [
        "2024-03-24", "2024-03-04", "2/30/2024", "25/12/2024", "2024-03-01", " 3/1/2024",
        "3/1/24", None]


def test_parse_dates_multi_precedence(spark):
    vals = ["5-Jan-2024", "05-jan-2024", "03/04/2024", "25/12/2024", "3-4-2024", "2/30/2024",
            "20240301", "PENDING", "2024-03-01", None, "31/02/2024"]
    assert one_col(spark, vals, dates.parse_date_multi) == [
        "2024-01-05", "2024-01-05", "2024-03-04", "2024-12-25", "2024-03-04", "2/30/2024",
        "20240301", "PENDING", "2024-03-01", None, "31/02/2024"]


def test_amount_repairs(spark):
    assert one_col(spark, ["$1,234.50", "€12", "(£7)", None], amounts.strip_currency) == [
        "1,234.50", "12", "(7)", None]
    assert one_col(spark, ["(123.45)", "($1,234.50)", "(12a)", "123", "((1))"],
                   amounts.accounting_negative) == [
        "-123.45", "-$1,234.50", "(12a)", "123", "((1))"]
    assert one_col(spark, ["1,234,567.50", "12,34", "1,2345", "a,123", "1,234"],
                   amounts.strip_thousands) == [
        "1234567.50", "12,34", "1,2345", "a,123", "1234"]


def test_exact_amount_tests(spark):
    df = spark.createDataFrame([(v,) for v in ["-0.001", "-0", "0", " -5 ", "1000000",
                                               "-1000000.01", "1e3", "two", "", None,
                                               "123456789012345678901234567890123456789012"]],
                               "v string")
    num = amounts.numeric_text("v")
    rows = df.select(num.isNotNull() & amounts.is_negative(num),
                     num.isNotNull() & amounts.abs_above(num, 1_000_000),
                     amounts.is_uncastable("v")).collect()
    assert [tuple(r) for r in rows] == [
        (True, False, False), (False, False, False), (False, False, False),
        (True, False, False), (False, False, False), (True, True, False),
        (False, False, True), (False, False, True), (False, False, False),
        (False, False, False), (False, True, False)]
