"""Comparison of road names despite case, accents, punctuation and a misspelling."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

STORED_NAME_CHARS = 150  # longer names are cut when they are stored


def _accented_letters() -> tuple[str, str]:
    """The accented lower-case Latin letters, and each one's letter without its
    accents, as Unicode decomposes them."""
    letters = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
               if c == c.lower() and len(unicodedata.normalize("NFD", c)) > 1}
    return "".join(letters), "".join(letters.values())


def folded(name: Column) -> Column:
    """A name without accents, case and punctuation, words one space apart."""
    text = F.translate(F.lower(F.substring(name, 1, STORED_NAME_CHARS)), *_accented_letters())
    return F.trim(F.regexp_replace(F.regexp_replace(text, r"\p{M}+", ""), r"[^\p{L}\p{Nd}]+", " "))


def one_letter_less(text: Column) -> Column:
    """A text and all that is left of it without one of its characters, as
    hashes: two texts one edit apart have one in common."""
    n = F.char_length(text)
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                          lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, n))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), shorter))


def one_edit_apart(a: Column, b: Column) -> Column:
    """One character inserted, deleted or replaced, and no digit among them."""
    digits = lambda text: F.regexp_replace(text, r"\P{Nd}+", "")
    return (F.levenshtein(a, b, 1) == 1) & (digits(a) == digits(b))
