"""Text cleaning expressions: BOM and CR, blank rows, trimming, null tokens, phones, ASCII."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedworks.specs import NULL_TOKENS

BOM = "\ufeff"
# Unicode white space plus the ASCII information separators that Python's str.isspace() accepts.
WHITE_SPACE = r"\p{IsWhite_Space}\x{1C}-\x{1F}"
# Characters removed by field trimming.
TRIM_CHARS = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom_crlf(line: Column | str, line_no: Column | str | None = None,
                   mode: str = "clean") -> Column:
    """Drop one trailing CR and one leading BOM.

    In ``clean`` mode the BOM is only removed on line 1 (``line_no`` must be given); in
    ``repair`` mode it is removed from any line.
    """
    line = _col(line)
    no_cr = F.regexp_replace(line, r"\r\z", "")
    no_bom = F.regexp_replace(no_cr, "^" + BOM, "")
    if mode == "repair":
        return no_bom
    if mode != "clean":
        raise ValueError(f"unknown mode {mode!r}")
    if line_no is None:
        raise ValueError("clean mode needs line_no")
    return F.when(_col(line_no) == 1, no_bom).otherwise(no_cr)


def is_blank_row(line: Column | str, sep: str = ",") -> Column:
    """True when the line holds only white space and separators."""
    return _col(line).rlike("^[" + WHITE_SPACE + _class_escape(sep) + r"]*\z")


def is_blank(line: Column | str) -> Column:
    """True when the line holds only white space."""
    return _col(line).rlike("^[" + WHITE_SPACE + r"]*\z")


def trim_ws(c: Column | str) -> Column:
    """Strip spaces, tabs, CR and LF from both ends; inner white space stays."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def strip_white_space(c: Column | str) -> Column:
    """Strip any Unicode white space from both ends."""
    return F.regexp_replace(_col(c), "^[" + WHITE_SPACE + "]+|[" + WHITE_SPACE + r"]+\z", "")


def nullify_tokens(c: Column | str, tokens: list[str] = NULL_TOKENS) -> Column:
    """NULL when the whole trimmed cell is a null token in any case; other values unchanged."""
    c = _col(c)
    return F.when(F.lower(strip_white_space(c)).isin([t.lower() for t in tokens]),
                  F.lit(None).cast("string")).otherwise(c)


PHONE_PATTERN = r"^(?:\d{3}|\(\d{3}\))[-. ]?\d{3}[-. ]?\d{4}\z"


def normalize_phone(c: Column | str) -> Column:
    """A whole-cell US number of three, three and four digits becomes +1 and ten digits."""
    c = _col(c)
    return F.when(c.rlike(PHONE_PATTERN),
                  F.concat(F.lit("+1"), F.regexp_replace(c, "[^0-9]", ""))).otherwise(c)


def base_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def folder_name(path: Column | str) -> Column:
    """Text before the last '/' (empty when there is none)."""
    p = _col(path)
    return F.when(F.instr(p, "/") > 0,
                  F.regexp_extract(p, r"^([\s\S]*)/[^/]*\z", 1)).otherwise(F.lit(""))


def _class_escape(chars: str) -> str:
    return "".join("\\" + ch if ch in "\\^-[]" else ch for ch in chars)


# Letters whose base letter has no canonical decomposition, and multi-letter folds.
_STROKE_LETTERS = {
    "Ø": "O", "ø": "o", "Ł": "L", "ł": "l", "Đ": "D", "đ": "d", "Ħ": "H", "ħ": "h",
    "Ŧ": "T", "ŧ": "t", "ı": "i", "Ŀ": "L", "ŀ": "l",
}
_MULTI_LETTER_FOLDS = {"ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE",
                       "ǽ": "ae", "Ǽ": "AE", "ǣ": "ae", "Ǣ": "AE"}


def _latin_fold_table() -> tuple[str, str]:
    """Single-character folds for the Latin-1 Supplement, Latin Extended-A and -B and Latin
    Extended Additional blocks.

    A letter folds to the ASCII letter its canonical decomposition starts with (é -> e,
    ễ -> e).
    """
    src, dst = [], []
    for cp in [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]:
        ch = chr(cp)
        if ch in _STROKE_LETTERS:
            src.append(ch)
            dst.append(_STROKE_LETTERS[ch])
            continue
        base = unicodedata.normalize("NFD", ch)[0]
        base = _STROKE_LETTERS.get(base, base)
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_SRC, _FOLD_DST = _latin_fold_table()


def transliterate_ascii(c: Column | str) -> Column:
    """Fold Latin letters to ASCII; every other non-ASCII code point becomes '?'."""
    out = F.translate(_col(c), _FOLD_SRC, _FOLD_DST)
    for ch, rep in _MULTI_LETTER_FOLDS.items():
        out = F.replace(out, F.lit(ch), F.lit(rep))
    return F.regexp_replace(out, r"[^\x{00}-\x{7F}]", "?")


def lower_ascii(c: Column | str) -> Column:
    """Text with A-Z lowered; other letters stay."""
    return F.translate(_col(c), string.ascii_uppercase, string.ascii_lowercase)
