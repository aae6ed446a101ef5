"""Normalization and tokenization of free text."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps accented lowercase letters in the Latin-1 and Latin Extended-A blocks to their base letters.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}


def normalize_text(text: Column | str) -> Column:
    """Lowercase A-Z, then collapse and trim whitespace. Other characters are unchanged."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lowercased, r"[ \t\r\n]+", " "))


def fold_case_and_accents(text: Column | str) -> Column:
    """Case-fold text and strip accents, in both composed and decomposed form."""
    lowercased = F.replace(F.lower(text), F.lit("ß"), F.lit("ss"))
    unaccented = F.translate(
        lowercased, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.regexp_replace(unaccented, r"\p{InCombiningDiacriticalMarks}", "")


def words(text: Column | str) -> Column:
    """Tokenize text into alphanumeric runs and individual symbols."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0)
