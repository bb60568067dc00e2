"""Column expressions for numeric parsing, score ordering and deterministic sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Round scores and means to six decimals for ranking, so floating-point summation order never affects a rank.
RANK_SCALE = 1e6

# Duration regexes as (full pattern, minutes pattern). Strict: '1h 45min', '45min', or '2h' followed by
# anything without 'min'. Lenient: also '1h 45m', '45m' and '1h45min', but no trailing text.
_STRICT_DURATION_PATTERNS = (
    r"(?s)\A(?:(?:\d{1,4}h )?\d{1,4}min\z|\d{1,4}h(?!.*min))",
    r"(\d+)min\z",
)
_LENIENT_DURATION_PATTERNS = (
    r"\A(?:\d{1,4}h|(?:\d{1,4}h ?)?\d{1,4}m(?:in)?)\z",
    r"(\d+)m(?:in)?\z",
)

# A display-formatted count, such as '1,234' or '(1.2K)', and the multiplier for each suffix.
_DISPLAY_COUNT_PATTERN = (
    r"\A *\(?(\d{1,3}(?:,\d{3})+|\d+(?:\.\d+(?=[KM]))?)([KM]?)\)? *\z"
)
_SUFFIX_MULTIPLIERS = {"": 1, "K": 1_000, "M": 1_000_000}


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse space-trimmed ASCII digits as `data_type`. Return null on invalid input or overflow."""
    digits = F.trim(text)
    return F.when(digits.rlike(r"\A\d+\z"), digits.try_cast(data_type))


def displayed_count(text: Column) -> Column:
    """Parse a formatted count such as '1234', '1,234' or '(1.2K)' as a bigint, or null if invalid."""
    number = F.replace(
        F.regexp_extract(text, _DISPLAY_COUNT_PATTERN, 1), F.lit(",")
    ).try_cast("decimal(25,6)")
    multipliers = F.create_map(
        *(F.lit(part) for pair in _SUFFIX_MULTIPLIERS.items() for part in pair)
    )
    count = number * multipliers[F.regexp_extract(text, _DISPLAY_COUNT_PATTERN, 2)]
    return F.when(text.rlike(_DISPLAY_COUNT_PATTERN), count.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse digits with an optional decimal point as a double, or null if invalid."""
    return F.when(text.rlike(r"\A(?:\d+\.?\d*|\.\d+)\z"), text.try_cast("double"))


def staged_rating(rating: Column) -> Column:
    """Round a rating half up to one decimal. Return null for NaN or overflow (100 and above)."""
    return rating.try_cast("decimal(3,1)")


def duration_minutes(duration: Column, lenient: bool = False) -> Column:
    """Parse a duration such as '1h 45min' into minutes, or null if invalid.

    Strict mode only recognizes 'min' as the minutes suffix, so it parses '1h 45m' as 60 and '45m' as null.
    """
    full_pattern, minutes_pattern = (
        _LENIENT_DURATION_PATTERNS if lenient else _STRICT_DURATION_PATTERNS
    )

    def extract_int(pattern: str) -> Column:
        return F.concat(F.lit("0"), F.regexp_extract(duration, pattern, 1)).try_cast(
            "int"
        )

    return F.when(
        duration.rlike(full_pattern),
        extract_int(r"\A(\d+)h") * 60 + extract_int(minutes_pattern),
    )


def parse_stored_minutes(minutes: Column) -> Column:
    """Parse the normalised catalogue's minutes string as an int, or null for values such as 'Unknown'."""
    return F.when(minutes.rlike(r"\A\d{1,9}\z"), minutes.try_cast("int"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that it doesn't propagate through averages."""
    return F.when(~F.isnan(value), value)


def desc_by_score(score: Column) -> Column:
    """Return a sort expression for `score` rounded to six decimals, descending with nulls last."""
    return F.floor(score * RANK_SCALE + 0.5).desc_nulls_last()


def is_in_sample(key: Column, fraction: Column, seed: int = 0) -> Column:
    """Return true for approximately `fraction` of the keys. Sampling is hash-based and independent of partitioning."""
    return F.xxhash64(F.lit(seed), key) / 2.0**64 + 0.5 <= fraction
