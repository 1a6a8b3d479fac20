"""Column expressions: text cleaning, phonetic codes, mixed-format dates, money rounding."""

from clientele.functions.dates import parse_mixed_date, whole_months_between, month_start
from clientele.functions.numeric import band_points, round_money, rounded_ratio
from clientele.functions.text import (
    clean_email, clean_name, clean_phone, title_case, soundex, strip_spaces,
)

__all__ = [
    "band_points", "clean_email", "clean_name", "clean_phone", "month_start",
    "parse_mixed_date", "round_money", "rounded_ratio", "soundex", "strip_spaces", "title_case",
    "whole_months_between",
]
