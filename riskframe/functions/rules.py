"""Column-expression builders for cleaning and classifying transaction text.

Every builder returns a native Spark ``Column`` (``when`` chains, ``contains``,
``regexp_extract``, map lookups), so the rules run inside whole-stage codegen
with no Python in the row path.  The rule sets are plain data so that callers
can pass their own.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address codes kept as their own bucket (region codes, then country codes).
ADDR1_KEEP = [299.0, 325.0, 204.0, 264.0, 330.0, 315.0, 441.0, 272.0, 123.0, 126.0,
              184.0, 337.0, 191.0, 181.0, 143.0, 476.0, 310.0, 327.0, 472.0]
ADDR2_KEEP = [87.0, 60.0, 96.0, 32.0, 65.0]

# Mail domains grouped into providers.
GOOGLE_DOMAINS = ["gmail", "gmail.com"]
YAHOO_DOMAINS = ["yahoo.fr", "yahoo.es", "yahoo.de", "yahoo.com.mx", "yahoo.com",
                 "yahoo.co.uk", "yahoo.co.jp"]
MICROSOFT_DOMAINS = ["hotmail.com", "outlook.com", "msn.com", "live.com.mx", "hotmail.es",
                     "hotmail.co.uk", "hotmail.de", "outlook.es", "live.com", "live.fr",
                     "hotmail.fr"]
ANON_DOMAINS = ["anonymous.com"]

# Payer and recipient values kept after the provider mapping; others become 'Other'.
PAYER_KEEP = ["protonmail.com", "mail.com", "aim.com", "embarqmail.com", "mac.com",
              "cableone.net", "icloud.com", "bellsouth.net", "comcast.net", "suddenlink.net",
              "charter.net", "frontier.com", "frontiernet.net", "ymail.com", "aol.com",
              "Google", "Microsoft", "Anon", "Yahoo"]
RECIPIENT_KEEP = ["protonmail.com", "mail.com", "netzero.net", "icloud.com", "Google",
                  "Microsoft", "suddenlink.net", "charter.net", "ymail.com", "rocketmail.com",
                  "aim.com", "Yahoo", "earthlink.net"]

# One dictionary for card network, card kind and match flags.
CARD_FLAG_CODES = {"visa": 1, "mastercard": 2, "american express": 3, "discover": 4,
                   "credit": 0, "debit": 1, "charge card": 3, "debit or credit": 4,
                   "T": 1, "F": 0, "M0": 0, "M1": 1, "M2": 2}

# Browser families, tested in this order as substrings of the lower-cased text.
BROWSERS = ["firefox", "chrome", "ie", "edge", "safari", "samsung browser", "facebook", "opera"]

# Device brands in rule order: (brand, substrings, prefixes) on lower-cased text.
DEVICE_RULES = [
    ("hisense", ["hisense"], []),
    ("samsung", ["sm", "samsung"], ["gt", "sc", "sg", "sp"]),
    ("moto", ["moto", "xt"], []),
    ("lg", ["lg"], ["vs"]),
    ("trident", ["trident"], []),
    ("huawei", ["huawei"], ["hi"]),
    ("lenovo", ["lenovo"], []),
    ("rv", ["rv"], []),
    ("apple", ["mac", "ios"], []),
    ("htc", ["htc"], []),
    ("asus", ["asus"], []),
    ("windows", ["windows"], []),
    ("blade", ["blade"], []),
    ("xiaomi", ["mi"], []),
    ("linux", ["linux"], []),
    ("sony", ["sony"], ["d5", "d6", "e2", "e5", "e6", "f3", "f5", "f8", "g3", "g6", "g8", "h3", "h5"]),
    ("google", ["pixel", "nexus"], []),
    ("alcatel", ["alcatel"], ["50", "60", "70", "80", "90", "one "]),
    ("ilium", ["ilium"], []),
    ("kindle", [], ["kf"]),
    ("nokia", [], ["ta"]),
    ("zte", ["zte"], ["z4", "z5", "z7", "z8", "z9"]),
]

# Device text relabelling that can fire on lower-cased text: (substring, label).
DEVICE_RELABEL = [("rv:", "RV"), ("kfa", "Amazon")]

# Screen classes by right-closed pixel-count ranges (label, lo, hi].
SCREEN_CLASSES = [("NA", -10, 0), ("SD", 0, 921_600), ("HD", 921_600, 2_073_600),
                  ("FHD", 2_073_600, 3_686_400), ("QHD", 3_686_400, 8_294_400),
                  ("4K", 8_294_400, 14_745_600), ("5K", 14_745_600, 150_000_000)]

# id_13 bins: (lo, hi] -> label.
ID13_BINS = [(-10, 0, 0.0), (0, 25, 1.0), (25, 50, 2.0), (50, 100, 3.0)]

# Origin of TransactionDT seconds.
TIME_ORIGIN = "2015-04-22 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_list_bucket(c, keep: list, label: str = "Others") -> Column:
    """Listed values as text ('299.0'); everything else, null included, becomes ``label``."""
    c = _col(c)
    return F.when(c.isin(keep), c.cast("string")).otherwise(F.lit(label))


def email_provider(c, payer: bool = True) -> Column:
    """Map a mail domain to its provider, then apply the payer or recipient keep-list."""
    c = _col(c)
    mapped = (F.when(c.isin(GOOGLE_DOMAINS), F.lit("Google"))
              .when(c.isin(YAHOO_DOMAINS), F.lit("Yahoo"))
              .when(c.isin(MICROSOFT_DOMAINS), F.lit("Microsoft")))
    if payer:
        mapped = mapped.when(c.isin(ANON_DOMAINS), F.lit("Anon"))
    mapped = mapped.otherwise(c)
    keep = PAYER_KEEP if payer else RECIPIENT_KEEP
    return F.when(mapped.isin(keep), mapped).otherwise(F.lit("Other"))


def dictionary_code(c, mapping: dict = CARD_FLAG_CODES) -> Column:
    """Look a value up in a literal map; null and unmapped values give null."""
    c = _col(c)
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.when(c.isNotNull(), F.try_element_at(lookup, c)).cast("int")


def browser_family(c, families: list = BROWSERS) -> Column:
    """First listed family occurring in the lower-cased text; none -> 'other', null -> 'misc'."""
    c = _col(c)
    low = F.lower(c)
    expr = F.when(c.isNull(), F.lit("misc"))
    for fam in families:
        expr = expr.when(low.contains(fam), F.lit(fam))
    return expr.otherwise(F.lit("other"))


def browser_version(c) -> Column:
    """Leftmost two digits or digit-dot-digit; no match -> 'generic'; null stays null."""
    c = _col(c)
    found = F.regexp_extract(c, r"(\d\d|\d\.\d)", 1)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(found == "", F.lit("generic")).otherwise(found)


def device_brand(c, rules: list = DEVICE_RULES, default: str = "other") -> Column:
    """First matching (substring or prefix) brand rule on lower-cased text."""
    low = F.lower(_col(c))
    expr = None
    for brand, subs, prefixes in rules:
        cond = None
        for s in subs:
            t = low.contains(s)
            cond = t if cond is None else (cond | t)
        for p in prefixes:
            t = low.startswith(p)
            cond = t if cond is None else (cond | t)
        expr = F.when(cond, F.lit(brand)) if expr is None else expr.when(cond, F.lit(brand))
    return F.coalesce(expr.otherwise(F.lit(None).cast("string")), F.lit(default))


def device_text(c, relabel: list = DEVICE_RELABEL, fill: str = "unknown_device") -> Column:
    """Fill, lower-case, cut before the first '/', then relabel by substring."""
    d = F.substring_index(F.lower(F.coalesce(_col(c), F.lit(fill))), "/", 1)
    expr = None
    for sub, label in relabel:
        expr = F.when(d.contains(sub), F.lit(label)) if expr is None else expr.when(d.contains(sub), F.lit(label))
    return expr.otherwise(d) if expr is not None else d


def screen_pixels(c) -> Column:
    """Pixel count of 'WxH' text; null text -> -1; any other shape -> null."""
    c = _col(c)
    pattern = r"^(\d+)x(\d+)$"
    w = F.regexp_extract(c, pattern, 1).try_cast("long")
    h = F.regexp_extract(c, pattern, 2).try_cast("long")
    return (F.when(c.isNull(), F.lit(-1).cast("long"))
            .when(c.rlike(pattern), F.try_multiply(w, h))
            .otherwise(F.lit(None).cast("long")))


def fixed_bins(c, bins: list) -> Column:
    """Label of the right-closed range (lo, hi] holding the value; outside all -> null."""
    c = _col(c)
    expr = None
    for lo, hi, label in bins:
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def screen_class(c) -> Column:
    """Screen class of 'WxH' text by right-closed pixel ranges."""
    return fixed_bins(screen_pixels(c), [(lo, hi, label) for label, lo, hi in SCREEN_CLASSES])


def id13_bin(c) -> Column:
    """id_13 bin after filling nulls with -1, as a double."""
    return fixed_bins(F.coalesce(_col(c), F.lit(-1.0)), ID13_BINS).cast("double")


def strip_prefix(c, n: int = 13) -> Column:
    """Drop the first ``n`` characters; null stays null."""
    return F.substring(_col(c), n + 1, 1 << 30)


def offset_timestamp(seconds, origin: str = TIME_ORIGIN) -> Column:
    """Origin (no time zone) plus a number of seconds."""
    return F.timestamp_add("SECOND", _col(seconds), F.lit(origin).cast("timestamp_ntz"))


def fractional_part(c) -> Column:
    """x - floor(x), in [0, 1)."""
    c = _col(c)
    return c - F.floor(c)


def as_text(c, dtype: str) -> Column:
    """Value as text for crossing: whole types plain, doubles with a fractional digit, null 'nan'."""
    c = _col(c)
    if dtype in ("double", "float"):
        whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
        text = F.when(whole, F.concat(F.format_string("%d", c.cast("long")), F.lit(".0"))).otherwise(c.cast("string"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("nan"))


def cross(parts: list[tuple[str, str]]) -> Column:
    """Join the text of several (column, type) parts with '_'."""
    return F.concat_ws("_", *[as_text(c, t) for c, t in parts])
