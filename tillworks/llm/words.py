"""Word splitting and hashing for batches of texts, using flat arrays."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillworks.llm.batches import unflatten, flatten

# Maps A-Z to a-z, and every non-alphanumeric ASCII byte to 0.
_ASCII_NORMALIZATION_TABLE = bytes(
    (
        byte
        if byte > 127
        else ord(chr(byte).lower())
        * (chr(byte) in string.ascii_letters + string.digits)
    )
    for byte in range(256)
)


class WordBatch(NamedTuple):
    """The words of a batch, in order. Text ``i`` spans ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def split_ascii_words(texts: pa.Array) -> WordBatch:
    """Lowercase A-Z and split on non-alphanumeric ASCII characters."""
    data, text_offsets = flatten(texts)
    normalized = np.frombuffer(
        data.tobytes().translate(_ASCII_NORMALIZATION_TABLE), np.uint8
    )
    is_word_byte = normalized != 0
    follows_boundary = np.concatenate([[True], ~is_word_byte])
    follows_boundary[text_offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_bytes = normalized[is_word_byte]
    words = unflatten(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return WordBatch(
        words, np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
    )


def split_unicode_words(texts: pa.Array) -> WordBatch:
    """Lowercase Unicode text and split on anything other than letters, marks and digits."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]+", " ")
    return split_ascii_words(pc.utf8_lower(cleaned))
