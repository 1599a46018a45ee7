"""Text parsing and cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point (or a leading
# point), optional exponent. `NaN`, `Infinity`, `1,5` and empty text do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The CJK unified ideographs kept by the display cleaners: U+4E00 to U+9FA5.
CJK_RANGE = r"\x{4e00}-\x{9fa5}"

# Punctuation deleted from scraped game names, besides spaces: ASCII symbols,
# then full-width and typographic marks, then three private-use and replacement
# characters (U+E009, U+F8F5, U+FFFD).
SCRAPED_NAME_PUNCTUATION = (
    "`~!@#$%^&*()+=|{}':;,[]<>/?"
    "！￥…（）—【】‘’“”；：。，、？"
    "\ue009\uf8f5\ufffd"
)


def field(parts: Column, index: int) -> Column:
    """Element ``index`` (0-based) of a split array, NULL when missing."""
    return F.get(parts, index)


def decimal_or_null(text: Column) -> Column:
    """Read text as a double when it is a plain decimal number, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def keep_cjk_alnum(text: Column, keep_space: bool = True) -> Column:
    """Keep only CJK ideographs, ASCII letters, digits (and spaces)."""
    space = " " if keep_space else ""
    return F.regexp_replace(text, f"[^{CJK_RANGE}a-zA-Z0-9{space}]", "")


def strip_chars(text: Column, chars: str) -> Column:
    """Delete every character of ``chars`` from ``text``."""
    escaped = "".join("\\" + c if c in "\\^[]-&" else c for c in chars)
    return F.regexp_replace(text, f"[{escaped}]", "")


# Pieces of a printed dict: a quoted text, a stretch without quotes, or a quote that nothing closes.
LITERAL_PIECES = r"""'[^'\\]*(?:\\.[^'\\]*)*'|"[^"\\]*(?:\\.[^"\\]*)*"|[^'"]+|['"]"""


def python_literal_to_json(text: Column) -> Column:
    """Rewrite Python-literal text (a dict printed by Python) so the JSON reader accepts it.

    Single quotes are already accepted by the reader; this turns ``None``,
    ``True`` and ``False`` outside quoted text into JSON literals and
    ``\\xNN`` escapes into ``\\u00NN``.
    """
    out = F.regexp_replace(text, r"\\x([0-9a-fA-F]{2})", r"\\u00$1")

    def bare(piece: Column) -> Column:
        words = piece
        for word, literal in (("None", "null"), ("True", "true"), ("False", "false")):
            words = F.regexp_replace(words, rf"\b{word}\b", literal)
        return F.when(piece.startswith("'") | piece.startswith('"'), piece).otherwise(words)

    pieces = F.regexp_extract_all(out, F.lit(LITERAL_PIECES), F.lit(0))
    return F.when(out.rlike("None|True|False"), F.array_join(F.transform(pieces, bare), "")).otherwise(out)
