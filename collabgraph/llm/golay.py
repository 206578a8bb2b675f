"""Fuzzy hashing of 23-bit words with the binary Golay code.

The code is perfect: every word is within Hamming distance 3 of exactly one of its 4,096 codewords. Two words within
distance 2 have an intermediate word, whose codeword is within distance 4 of both. Such words therefore always share
a codeword within distance 4. Every word has either one or six codewords within that distance.
"""

from itertools import combinations

import numpy as np

from collabgraph.llm.ragged import Ragged, lengths_to_offsets

WORD_BITS, INDEX_BITS = 23, 12
MAX_HAMMING_DISTANCE = 2
_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


class GolayDecoder:
    """Syndrome decoder with a lookup table of all error patterns of up to four bits."""

    def __init__(self):
        bits = [1 << position for position in range(WORD_BITS)]
        errors = np.array(
            [
                sum(error_bits)
                for weight in range(5)
                for error_bits in combinations(bits, weight)
            ]
        )
        syndromes = _compute_syndromes(errors)
        self._errors = Ragged(
            errors[np.argsort(syndromes, kind="stable")],
            lengths_to_offsets(np.bincount(syndromes)),
        )

    def nearby(self, words: np.ndarray) -> Ragged:
        """Return the 12-bit indices of the codewords within Hamming distance 4 of each word, nearest first."""
        errors = self._errors.take(_compute_syndromes(words))
        return Ragged(
            (np.repeat(words, errors.lengths) ^ errors.values) >> _CHECK_BITS,
            errors.offsets,
        )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word, treated as a polynomial, modulo the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words
