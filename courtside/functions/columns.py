"""Column builders shared by every job.

All of them are plain Spark expressions (no Python per row), so they stay
inside whole-stage code generation and never raise under ANSI mode: text
that does not parse becomes NULL, as the lenient casts of a non-ANSI
session would give.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral with an optional sign and surrounding white space, such as
# "1753681", " -12.50 ", ".5" or "7.". Anything else ("n/a", "$1,234", "",
# "1e5") is not a number.
DECIMAL_NUMERAL = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$"

# Text a lenient integer cast accepts: sign, whole digits, optional fraction
# that is cut off ("82.7" is 82), or only a fraction (".5" is 0).
_INT_WITH_FRACTION = r"^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$"
_FRACTION_ONLY = r"^\s*[+-]?\.[0-9]+\s*$"

# One to three digits not followed by another digit: the last three digits of
# the first run ("13th overall" is 13, "1234th" is 234).
DRAFT_DIGITS = r"\d{1,3}(?!\d)"

# Position cleaning: keep the first two words, then collapse dual labels to
# their leading position. Each pattern applies to the result of the previous.
POSITION_RULES: tuple[tuple[str, str], ...] = (
    ("Center/Forward", "Center"),
    ("Forward/Center", "Forward"),
    ("Forward/Guard", "Forward"),
    ("Guard/Forward", "Guard"),
    ("Center and", "Center"),
)

# The seven position labels a clean roster is expected to hold.
EXPECTED_POSITIONS: tuple[str, ...] = (
    "Center",
    "Forward",
    "Guard",
    "Point Guard",
    "Power Forward",
    "Shooting Guard",
    "Small Forward",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_numeral(c: str | Column) -> Column:
    """True when the text is a plain decimal number; NULL text gives NULL."""
    return _col(c).rlike(DECIMAL_NUMERAL)


def salary_number(c: str | Column) -> Column:
    """Salary text as a double; NULL unless the text is a decimal numeral."""
    c = _col(c)
    # The double parser ignores the same surrounding white space the pattern allows.
    return F.when(c.rlike(DECIMAL_NUMERAL), c.try_cast("double"))


def lenient_int(c: str | Column) -> Column:
    """Integer from text the way a non-ANSI cast reads it.

    The fraction is truncated, surrounding white space is ignored, and
    anything else (exponents, letters, overflow) gives NULL.
    """
    c = _col(c)
    # Plain integers (the usual case) parse without a regular expression.
    return F.coalesce(
        c.try_cast("int"),
        F.when(c.rlike(_INT_WITH_FRACTION), F.regexp_extract(c, _INT_WITH_FRACTION, 1).try_cast("int"))
        .when(c.rlike(_FRACTION_ONLY), F.lit(0)),
    )


def lenient_double(c: str | Column) -> Column:
    """Double from text; unparsable text gives NULL instead of an error."""
    return _col(c).try_cast("double")


def sentinel_double(c: str | Column, sentinel: str = "-", value: float = 0.0) -> Column:
    """A marker text becomes a fixed number; other text is read as a double."""
    c = _col(c)
    return F.when(c == F.lit(sentinel), F.lit(value)).otherwise(c.try_cast("double"))


def year_prefix(c: str | Column) -> Column:
    """Integer year from the first four characters ("1998-99" is 1998)."""
    return lenient_int(F.substring(_col(c), 1, 4))


def leading_words(c: str | Column, n: int = 2) -> Column:
    """The first n pieces of a white-space split, joined by one space.

    Splitting keeps empty pieces, so leading or doubled blanks survive as in
    " Center" (a blank then "Center").
    """
    return F.concat_ws(" ", F.slice(F.split(_col(c), r"\s+"), 1, n))


def replace_chain(c: str | Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply regular-expression replacements in order, each on the previous result."""
    out = _col(c)
    for pattern, replacement in rules:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def primary_position(c: str | Column, rules: Sequence[tuple[str, str]] = POSITION_RULES) -> Column:
    """Reduce a multi-position label to its leading position."""
    return replace_chain(leading_words(c, 2), rules)


def extract_digits(c: str | Column) -> Column:
    """Draft number from ordinal text ("13th overall" is 13); no digits gives NULL."""
    return F.regexp_extract(_col(c), DRAFT_DIGITS, 0).try_cast("int")


def rounded_ratio(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """num / den rounded half up; NULL for a zero or NULL divisor."""
    return F.round(F.try_divide(_col(num), _col(den)), places)


def half_up_mean_of_cents(cents_sum: str | Column, n: str | Column) -> Column:
    """Exact mean of whole cents, rounded half up to a cent, as a double in units.

    ``cents_sum`` is the integer sum of values in cents and ``n`` their count.
    Integer arithmetic avoids the half-cent ties a double mean can get wrong.
    """
    s = _col(cents_sum).cast("decimal(38,0)")
    n = _col(n).cast("decimal(38,0)")
    # Whole-number division: "/" rounds a long quotient before it could be cut down.
    mag = F.call_function("div", F.abs(s) * 2 + n, n * 2)
    return F.when(n > 0, (F.signum(s) * mag / 100).cast("double"))


def to_cents(c: str | Column) -> Column:
    """A two-place amount as whole cents."""
    return F.round(_col(c) * 100).cast("long")


# Text form of raw birth dates, such as "March 3, 1990".
BIRTH_DATE_FORMAT = "MMMM d, yyyy"


def birth_date(c: str | Column) -> Column:
    """Raw birth date text as a date; NULL when it does not read as one."""
    return F.try_to_date(F.trim(_col(c)), BIRTH_DATE_FORMAT)


def name_key(c: str | Column) -> Column:
    """A name for matching: outer white space removed, inner runs made one space, lower case."""
    stripped = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(stripped, r"\s+", " "))
