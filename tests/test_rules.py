"""Column rules on small rows built here, including odd ones (nulls, case, spaces, malformed text)."""

import pytest
from pyspark.sql import functions as F

from riskframe.functions import rules


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def apply(spark, values, expr, typ="string"):
    return [r[0] for r in one_col(spark, values, typ).select(expr).collect()]


def test_browser_family(spark):
    got = apply(spark, ["android webview 4.0", "Chrome 63.0", "lynx", None, "Samsung Browser 7"],
                rules.browser_family("x"))
    assert got == ["ie", "chrome", "other", "misc", "samsung browser"]


def test_browser_version(spark):
    got = apply(spark, ["chrome 63.0", "mobile safari 9.0", "firefox", None, "ie 11.0 for desktop"],
                rules.browser_version("x"))
    assert got == ["63", "9.0", "generic", None, "11"]


def test_device_brand_order_and_prefixes(spark):
    got = apply(spark, ["SM-G930V Build/NRD90M", "rv:11.0", "Windows", "iOS Device", "KFAUWI", "one touch",
                        "TA-1003", None, "zzz", "Z981", "qqq"],
                rules.device_brand("x"))
    assert got == ["samsung", "rv", "windows", "apple", "kindle", "alcatel", "nokia", "other", "other", "zte", "other"]


def test_screen_pixels_and_class(spark):
    vals = ["1280x720", "1920x1080", "0x0", "1280X720", "unknown", None, "5120x2880"]
    df = one_col(spark, vals).select(rules.screen_pixels("x").alias("p"), rules.screen_class("x").alias("c"))
    got = [(r.p, r.c) for r in df.collect()]
    assert got == [(921600, "SD"), (2073600, "HD"), (0, "NA"), (None, None), (None, None), (-1, "NA"),
                   (14745600, "4K")]


def test_id13_bins(spark):
    got = apply(spark, [None, 0.0, 25.0, 26.0, 100.0, 101.0], rules.id13_bin("x"), "double")
    assert got == [0.0, 0.0, 1.0, 2.0, 3.0, None]


def test_email_provider_rules(spark):
    vals = ["gmail.com", "yahoo.fr", "msn.com", "anonymous.com", "aol.com", "example.org", None, "Gmail.com",
            "gmail.com "]
    payer = apply(spark, vals, rules.email_provider("x", payer=True))
    recipient = apply(spark, vals, rules.email_provider("x", payer=False))
    assert payer == ["Google", "Yahoo", "Microsoft", "Anon", "aol.com", "Other", "Other", "Other", "Other"]
    assert recipient == ["Google", "Yahoo", "Microsoft", "Other", "Other", "Other", "Other", "Other", "Other"]


def test_dictionary_codes(spark):
    got = apply(spark, ["visa", "debit or credit", "T", "F", "M2", "Visa", None, "x"], rules.dictionary_code("x"))
    assert got == [1, 4, 1, 0, 2, None, None, None]


def test_keep_list_bucket(spark):
    got = apply(spark, [299.0, 999.0, None], rules.keep_list_bucket("x", rules.ADDR1_KEEP), "double")
    assert got == ["299.0", "Others", "Others"]


def test_device_text(spark):
    got = apply(spark, ["Trident/7.0", "rv:11.0", "KFAUWI Build/LVY48F", None, "SM-G930V Build/NRD90M"],
                rules.device_text("x"))
    assert got == ["trident", "RV", "Amazon", "unknown_device", "sm-g930v build"]


def test_calendar_origin(spark):
    from riskframe.plans.derive import calendar_columns
    df = spark.createDataFrame([(90000,)], "TransactionDT long").select(
        *[v.alias(k) for k, v in calendar_columns().items()])
    r = df.first()
    assert (r.ymd, r.ym, r.weekday, r.hour, r.day) == ("2015-4-23", "2015-4", 3, 1, 23)


def test_cross_text(spark):
    df = spark.createDataFrame([(13371, 299.0, None, "visa ")], "a long, b double, c double, d string")
    got = df.select(rules.cross([("a", "bigint"), ("b", "double"), ("c", "double"), ("d", "string")])).first()[0]
    assert got == "13371_299.0_nan_visa "


@pytest.mark.parametrize("text,expected", [("match_status:2", "2"), (None, None)])
def test_strip_prefix(spark, text, expected):
    assert apply(spark, [text], rules.strip_prefix("x")) == [expected]


def test_fractional_part(spark):
    got = apply(spark, [12.5, 3.0, None], rules.fractional_part(F.col("x")), "double")
    assert got == [0.5, 0.0, None]
