"""Text normalisers shared by every join key and parsed cell.

All of them are plain Column expressions, so they run inside whole-stage
codegen on the executors and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeledger.functions.common import as_col

# Unicode white space as Python's str.isspace() sees it: ASCII controls
# \t-\r and \x1c-\x1f, space, NEL, no-break space, the U+2000 block, line and
# paragraph separators, narrow no-break, medium math and ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Thousands separators, percent signs and the
# D/F suffixes that Java's parser would accept are deliberately excluded.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Most cells hold plain whole numbers, which need no further look.
SHORT_INTEGER_PATTERN = r"^[0-9]{1,15}\z"
CANONICAL_INTEGER_PATTERN = r"^(0|[1-9][0-9]*)\z"

# Option texts that mean "no option"; compared after stripping, ignoring case.
NO_OPTION_WORDS = ["단일", "기본옵션", "선택안함", "없음", "null", "none"]

# Representative-option flags; compared upper-cased, untrimmed.
REP_FLAG_WORDS = ["O", "Y", "TRUE"]


def apply_once(c, function) -> Column:
    """``function`` of a text that is worked out once, however often the function uses it.

    The function stays out of the code that Spark generates for the whole stage. For long
    rewrites that few cells need, this keeps that code small enough to be compiled.
    """
    return F.element_at(F.transform(F.array(as_col(c)), function), 1)


def _starts_black(c: Column) -> Column:
    """True when the text begins with a character that is beyond doubt no white space:
    printable ASCII, or anything after the last white space character."""
    return ((c >= "!") & (c < "\x7f")) | (c >= chr(ord(max(WHITESPACE_CHARS)) + 1))


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    A character-set trim, not a regular expression, and only where an end of the text
    may be white space, so it is cheap per row.
    """
    c = as_col(c)
    return F.when(_starts_black(c) & _starts_black(F.right(c, F.lit(1))), c).otherwise(F.btrim(c, F.lit(WHITESPACE_CHARS)))


def is_decimal_text(c) -> Column:
    """True when the (already stripped) text is a decimal number."""
    return as_col(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c) -> Column:
    """Read a text cell as a double; anything but a decimal number is null.

    Surrounding white space is ignored. ``12,900``, ``25%`` and blanks give
    null, so callers choose their own default.
    """
    c = as_col(c)
    other = apply_once(strip_unicode(c), lambda s: F.when(is_decimal_text(s), s.try_cast("double")))
    return F.when(c.rlike(SHORT_INTEGER_PATTERN), c.try_cast("double")).otherwise(other)


# Rewrites that bring a decimal number to its canonical text. Every pattern is
# anchored to the whole string having a decimal shape, so any other text passes
# through unchanged; they run as one nested expression over the stripped cell.
_CANONICAL_REWRITES = [
    (r"^([+-]?)(\.[0-9]+)$", "$10$2"),  # a bare fraction gets its zero (group 1, then 0)
    # A plus sign, leading zeros, trailing zeros of a fraction and a bare trailing point go.
    (r"^(?:\+|(-))?0*([0-9]+)(?:(\.[0-9]*[1-9])|\.)?0*$", "$1$2$3"),
    (r"^-0$", "0"),  # negative zero
]

# A decimal number written with an exponent: sign, whole digits, fraction digits, exponent.
EXPONENT_PATTERN = r"^([+-]?)([0-9]*)\.?([0-9]*)[eE]([+-]?[0-9]+)$"

# Exponents beyond this are no product numbers; such text is kept as it is.
MAX_EXPONENT = 1000


def _canonical_plain(s: Column) -> Column:
    for pattern, replacement in _CANONICAL_REWRITES:
        s = F.regexp_replace(s, pattern, replacement)
    return s


def _expand_exponent(s: Column) -> Column:
    """A decimal number with an exponent, written out by moving its point; null for other text."""
    sign, whole, fraction, exponent = (F.regexp_extract(s, EXPONENT_PATTERN, i) for i in range(1, 5))
    exponent = exponent.try_cast("int")
    digits = F.concat(whole, fraction)
    point = F.length(whole) + exponent
    # Zeros fill up the digits on the side where the point leaves them.
    zeros_before = F.repeat(F.lit("0"), F.greatest(-point, F.lit(0)))
    zeros_after = F.repeat(F.lit("0"), F.greatest(point - F.length(digits), F.lit(0)))
    filled = F.concat(zeros_before, digits, zeros_after)
    at = F.greatest(point, F.lit(0))
    written = F.concat(sign, F.lit("0"), F.substr(filled, F.lit(1), at), F.lit("."), F.substr(filled, at + 1))
    return F.when(exponent.between(-MAX_EXPONENT, MAX_EXPONENT), written)


def normalize_id(c) -> Column:
    """Canonical product ID used by every join on products.

    Null becomes ``''``; surrounding Unicode white space is stripped; a decimal
    number is rewritten exactly (``1001.0`` → ``1001``, ``007`` → ``7``,
    ``12.50`` → ``12.5``, ``1e3`` → ``1000``) and any other text is kept as
    stripped. Numbers of any length are rewritten as text, so nothing is
    rounded; one with an exponent beyond ``MAX_EXPONENT`` is kept as text.
    Applying it twice gives the same result as once.
    """
    c = as_col(c)

    def canonical(s: Column) -> Column:
        written = F.when(s.rlike(EXPONENT_PATTERN), F.coalesce(_expand_exponent(s), s)).otherwise(s)
        return F.when(is_decimal_text(s), _canonical_plain(written)).otherwise(s)

    # Fast path: text that already is a canonical integer skips the rewrites.
    rewritten = apply_once(strip_unicode(c), canonical)
    return F.coalesce(F.when(c.rlike(CANONICAL_INTEGER_PATTERN), c).otherwise(rewritten), F.lit(""))


def normalize_option(c) -> Column:
    """Canonical option text; every placeholder for "no option" becomes ``''``.

    Strips Unicode white space; null, empty and the placeholder words (any
    case) give ``''``. Other text keeps its case and inner spaces.
    """
    s = strip_unicode(c)
    exact = [w for w in NO_OPTION_WORDS if w.lower() == w.upper()]
    cased = [w for w in NO_OPTION_WORDS if w.lower() != w.upper()]
    # Only the Latin placeholder words need case folding; they are 4 letters.
    folded = (F.length(s) == 4) & F.lower(s).isin(cased)
    blank = s.isin([""] + exact) | folded
    return F.coalesce(F.when(~blank, s), F.lit(""))


def parse_rep_flag(c) -> Column:
    """True for O, Y or TRUE in any case, without trimming; null is false."""
    return F.coalesce(F.upper(as_col(c)).isin(REP_FLAG_WORDS), F.lit(False))
