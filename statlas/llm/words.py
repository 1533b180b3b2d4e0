"""Word tokenisation shared by the Spark, Python and NumPy code paths.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lower-cased, so
results do not depend on the runtime's Unicode tables and text offsets are preserved.
"""

import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from statlas.functions.names import column
from statlas.llm.ragged import lengths_to_offsets, to_string_array, utf8_bytes

WORD_PATTERN = re.compile("[a-zA-Z0-9\x80-\U0010ffff]+")
IS_WORD_BYTE = np.array([bool(WORD_PATTERN.match(chr(byte))) for byte in range(256)])
_LOWER_OR_SPACE = bytes(
    byte if IS_WORD_BYTE[byte] else ord(" ") for byte in range(256)
).lower()


def sanitise_text(name: str) -> Column:
    """Return a column as valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def lower_ascii(text: Column) -> Column:
    """Lower-case ASCII letters only. This is several times slower than tokenising the text."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Tokenise text into an array of words, preserving case."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN.pattern), 0)


def word_list(text: bytes) -> list[bytes]:
    """Tokenise UTF-8 bytes into lower-cased words."""
    return text.translate(_LOWER_OR_SPACE).split()


def word_array(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a flat, dictionary-encoded array of case-preserved words and each text's offsets into it."""
    data, offsets = utf8_bytes(texts)
    in_word = IS_WORD_BYTE[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    tokens = to_string_array(data[in_word], lengths_to_offsets(ends - starts + 1))
    return tokens.dictionary_encode(), np.searchsorted(starts, offsets)
