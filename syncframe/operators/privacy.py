"""Privacy operators: ordered PII redaction of free text, secret redaction inside records, masking.

Texts are redacted by JVM regular expressions; records, whose shape is open, are walked in Python.  `(?U)` makes `\\b`, `\\d` and `\\s` Unicode-aware,
which is how the patterns behave on accented text in the source systems.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from syncframe.operators.credentials import REDACTED, is_secret_name, redact_credentials

# Personal data in the order it is replaced, each by the public definition of its format.  Long numbers come
# first, so no part of one is taken for a shorter kind.
PII_PATTERNS: list[tuple[str, str, str]] = [
    # local part, "@" and a domain of at least two labels
    ("email", r"(?<![\w.+-])[\w.+'-]+@(?:[\w-]+\.)+[^\W\d_]{2,}", "[EMAIL]"),
    # payment card: 13 to 19 digits, mostly written in groups of four
    ("card", r"(?<!\d)(?:\d{4}[ -]?){3}\d{1,7}(?!\d)", "[CARD]"),
    # North American number: area code (perhaps in parentheses), exchange and line, perhaps after +1
    ("phone", r"(?<![\w+])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}(?!\d)", "[PHONE]"),
    # social security number: area, group and serial
    ("ssn", r"(?<!\d)\d{3}([ -])\d{2}\1\d{4}(?!\d)", "[SSN]"),
    # day and month in either order, then a year of two or four digits
    ("date", r"(?<!\d)\d{1,2}([/-])\d{1,2}\1(?:\d{4}|\d{2})(?!\d)", "[DATE]"),
    # IPv4: four numbers from 0 to 255
    ("ip", r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)", "[IP]"),
    # house number, one to four words and a kind of street
    ("street", r"(?i)(?<!\w)\d{1,6} (?:[^\W\d_]+ ){1,4}(?:street|avenue|road|boulevard|lane|drive|court|square|st|ave|rd|blvd|ln|dr)(?!\w)", "[ADDRESS]"),
    # ZIP code, perhaps with its four-digit extension
    ("zip", r"(?<![\w-])\d{5}(?:-\d{4})?(?![\w-])", "[ZIP]"),
]
# The travel profile keeps emails and ZIP-like codes (org codes look like ZIP codes).
PROFILE_SKIPS = {"expense": set(), "travel": {"email", "zip"}}

# Fields that hold a phone number, also when it is sent as a number.
PHONE_NAMES = {"phone", "telephone", "tel", "mobile", "cell", "fax"}
TRUNCATION_MARK = "...[TRUNCATED]"


def _unicode(pattern: str) -> str:
    if pattern.startswith("(?i)"):
        return "(?iU)" + pattern[4:]
    return "(?U)" + pattern


def redact_text(c: Column, profile: str = "expense", max_len: int | None = None) -> Column:
    """Apply the PII patterns in order; optionally cut at max_len characters with a truncation mark."""
    out = c
    for name, pattern, placeholder in PII_PATTERNS:
        if name in PROFILE_SKIPS[profile]:
            continue
        if name == "email":
            # An email needs an '@'; most texts have none, so the costly scan is skipped for them.
            out = F.when(out.contains("@"), F.regexp_replace(out, _unicode(pattern), placeholder)).otherwise(out)
            continue
        out = F.regexp_replace(out, _unicode(pattern), placeholder)
    if max_len is not None:
        out = F.when(F.length(out) > max_len, F.concat(F.substring(out, 1, max_len), F.lit(TRUNCATION_MARK))).otherwise(out)
    return out


def has_match(c: Column, names: Sequence[str]) -> Column:
    """True when any of the named PII patterns occurs in the text."""
    conds = [(c.contains("@") & c.rlike(_unicode(p))) if n == "email" else c.rlike(_unicode(p)) for n, p, _ in PII_PATTERNS if n in names]
    out = F.lit(False)
    for cond in conds:
        out = out | F.coalesce(cond, F.lit(False))
    return out


def redact_record(value: object, profile: str = "expense") -> object:
    """A JSON value of any shape without secrets and personal data.

    The value of a field with a secret name is replaced whole.  In all other text, also inside lists and as a record
    of its own, credentials are replaced wherever they stand, also in JSON, headers and addresses that the text
    quotes, and then personal data.
    """
    if isinstance(value, dict):
        return {k: _redact_field(k, v, profile) for k, v in value.items()}
    if isinstance(value, list):
        return [redact_record(v, profile) for v in value]
    if isinstance(value, str):
        value = redact_credentials(value, lambda found: redact_record(found, profile))
        for name, pattern, placeholder in PII_PATTERNS:
            if name not in PROFILE_SKIPS[profile]:
                value = re.sub(pattern, placeholder, value)
    return value


def _redact_field(name: str, value: object, profile: str) -> object:
    if value is None:
        return None
    if is_secret_name(name):
        return REDACTED
    if isinstance(value, (int, float)) and not isinstance(value, bool) and not PHONE_NAMES.isdisjoint(re.split(r"[\W\d_]+", re.sub(r"([a-z])([A-Z])", r"\1_\2", name).lower())):
        return "[PHONE]"
    return redact_record(value, profile)


def mask(c: Column, visible: int = 4, max_stars: int = 10) -> Column:
    """Keep `visible` characters at each end with at most `max_stars` stars between; short values fully starred."""
    n = F.char_length(c)
    stars = F.repeat(F.lit("*"), F.least(n - 2 * visible, F.lit(max_stars)))
    return F.when(c.isNull(), F.lit(None)).when(n <= 2 * visible, F.repeat(F.lit("*"), n)).otherwise(
        F.concat(F.substring(c, 1, visible), stars, F.substring(c, -visible, visible))
    )
