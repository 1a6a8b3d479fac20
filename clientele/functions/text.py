"""Text expressions used to clean customer records and block names phonetically.

All are built from native Spark functions so they run inside whole-stage
code generation (or as JVM higher-order functions), never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Symbols that exports append to or prepend before names.
NAME_SYMBOLS = "™©"

# Soundex digit for each letter A to Z; vowels, H, W and Y map to 0.
SOUNDEX_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SOUNDEX_DIGITS = "01230120022455012623010202"

_ALNUM = r"\p{L}\p{N}"


def strip_spaces(c: Column) -> Column:
    """Remove U+0020 spaces at both ends only (tabs and other blanks stay)."""
    return F.trim(c)


def clean_email(c: Column) -> Column:
    """Trimmed, lower-cased email; NULL when missing or when it has no '@'.

    Other malformations (no dot, doubled '@') survive and are reported by
    the email-format check instead.
    """
    trimmed = strip_spaces(c)
    return F.when(trimmed.contains("@"), F.lower(trimmed))


def title_case(c: Column) -> Column:
    """Upper-case the first character of every run of Unicode letters and digits.

    The rest of each run is lower-cased, so 'jean-pierre' becomes
    'Jean-Pierre' and "o'neil" becomes "O'Neil"; a combining mark ends a run.
    Spark's ``initcap`` only starts words after spaces.
    """
    runs = F.regexp_extract_all(c, F.lit(f"([{_ALNUM}]+|[^{_ALNUM}]+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(f"^[{_ALNUM}]"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r),
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def clean_name(c: Column) -> Column:
    """Delete the export's name symbols, trim spaces, then title-case."""
    return title_case(strip_spaces(F.translate(c, NAME_SYMBOLS, "")))


def clean_phone(c: Column) -> Column:
    """Keep digits and '+' only; may yield ''; NULL stays NULL."""
    return F.regexp_replace(c, r"[^0-9+]", "")


def soundex(c: Column) -> Column:
    """Soundex of a string of letters A-Z; the empty string codes as ''.

    Letters map to digits, runs of equal digits collapse, the first digit is
    replaced by the first letter, zeros are dropped, and the code is cut or
    padded with '0' to four characters. Because vowels, H and W collapse as 0
    before zeros are removed, H and W separate equal codes (ASHCRAFT is A226),
    unlike Spark's built-in ``soundex``.
    """
    digits = F.translate(c, SOUNDEX_LETTERS, SOUNDEX_DIGITS)
    collapsed = F.regexp_replace(digits, r"(\d)\1+", "$1")
    tail = F.regexp_replace(F.substring(collapsed, 2, 1 << 30), "0", "")
    code = F.rpad(F.concat(F.substring(c, 1, 1), tail), 4, "0")
    return F.when(c == "", F.lit("")).otherwise(code)
