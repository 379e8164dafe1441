"""Text expressions: name normalisation and blank handling."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, functions as F


def _decomposable_latin() -> tuple[str, str]:
    """Precomposed Latin letters (U+00C0..U+024F, U+1E00..U+1EFF) whose canonical decomposition
    is one ASCII letter plus combining marks, with that letter."""
    accented, plain = [], []
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch)
                       if not unicodedata.combining(c))
        if len(base) == 1 and base != ch and base.isascii() and base.isalpha():
            accented.append(ch)
            plain.append(base)
    return "".join(accented), "".join(plain)


ACCENTED_LETTERS, PLAIN_LETTERS = _decomposable_latin()

# Letters and signs without a canonical decomposition, folded to plain text:
# ligatures become two letters, stroked letters their bare letter, and
# typographic apostrophes the ASCII apostrophe.
LIGATURE_FOLDS = (("œ", "oe"), ("æ", "ae"), ("ß", "ss"), ("ĳ", "ij"),
                  ("ﬀ", "ff"), ("ﬁ", "fi"), ("ﬂ", "fl"), ("ﬃ", "ffi"), ("ﬄ", "ffl"), ("ﬆ", "st"))
STROKED_FROM = "øđłħŧƀ’‘ʼ"
STROKED_TO = "odlhtb'''"

FOLD_FROM = ACCENTED_LETTERS + STROKED_FROM
FOLD_TO = PLAIN_LETTERS + STROKED_TO


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Lower-case and fold accents and ligatures to plain Latin letters.

    Nothing is trimmed, and hyphens and spaces stay, so ``Paris-Nord`` and
    ``Paris Nord`` remain different names. Combining marks left over from
    decomposed input are removed as well.
    """
    x = F.lower(_col(c))
    for src, dst in LIGATURE_FOLDS:
        x = F.replace(x, F.lit(src), F.lit(dst))
    x = F.translate(x, FOLD_FROM, FOLD_TO)
    return F.regexp_replace(x, r"\p{M}", "")


def norm_sql(expr: str) -> str:
    """The same folding as :func:`norm`, written in portable SQL text."""
    x = f"lower({expr})"
    for src, dst in LIGATURE_FOLDS:
        x = f"replace({x}, '{src}', '{dst}')"
    frm = FOLD_FROM.replace("'", "''")
    to = FOLD_TO.replace("'", "''")
    x = f"translate({x}, '{frm}', '{to}')"
    return f"regexp_replace({x}, '\\p{{M}}', '', 'g')"


def first_word(c: Column | str) -> Column:
    """Text before the first space (the whole text when it has none)."""
    return F.split_part(_col(c), F.lit(" "), F.lit(1))


def strip_blank(c: Column | str) -> Column:
    """Remove surrounding Unicode white space; an empty result becomes NULL."""
    stripped = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    return F.nullif(stripped, F.lit(""))
