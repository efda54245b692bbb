"""Text standardisation as native column expressions (no Python UDFs).

* ``strip``: drop leading and trailing white space.  The class is Python's
  ``str.strip`` set: ASCII blanks, tabs, newlines and the separators
  U+001C-U+001F, plus Unicode white space such as the no-break space.  Inner
  runs stay.
* ``lower``: Unicode lower-casing.
* ``fold``: transliterate to plain letters the way decomposition does: take
  the canonical decomposition, drop the combining marks, and map ``đ``/``Đ``
  (which do not decompose) to ``d``/``D``.  Other scripts are left as they are.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends (valid in Java regex and in RE2).
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
STRIP_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Letters with a stroke that have no decomposition but fold like the others.
EXTRA_FOLDS = {"đ": "d", "Đ": "D"}

_HANGUL = range(0xAC00, 0xD7A4)


@lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """(from, to) strings for ``translate``: every BMP character whose canonical
    decomposition is one base character plus combining marks maps to that base."""
    src, dst = [], []
    for cp in range(0xC0, 0x10000):
        if cp in _HANGUL or 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    for ch, base in EXTRA_FOLDS.items():
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


def strip(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def lower(c: Column | str) -> Column:
    return F.lower(_col(c))


def fold(c: Column | str) -> Column:
    src, dst = fold_table()
    return F.regexp_replace(F.translate(_col(c), src, dst), r"\p{M}", "")


def clean_text(c: Column | str) -> Column:
    """Strip, lower-case and fold, in that order."""
    return fold(lower(strip(c)))


def split_part(c: Column | str, index: int, sep: str = " - ") -> Column:
    """The ``index``-th (0-based) part of ``c`` split on a literal separator; NULL if absent."""
    return F.get(F.split(_col(c), _regex_literal(sep)), F.lit(index))


def full_name(first: Column | str, middle: Column | str, last: Column | str) -> Column:
    """First, middle and last name joined by single spaces, NULL parts skipped."""
    return F.concat_ws(" ", _col(first), _col(middle), _col(last))


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-" else ch for ch in s)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
