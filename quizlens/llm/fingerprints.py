"""Document fingerprints: one-permutation MinHash over word shingles.

All shingle hashes of a text are put into equal bins by their high bits, and each bin keeps
its smallest hash.  An empty bin copies the value of a filled one, chosen by a hash of both
bin numbers, so two texts with the same filled bins choose alike.  The low byte of each bin
is stored in hex.  Everything happens inside the text's own row: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quizlens.llm.common import SHINGLE_WORDS, let, shingle_hashes

#: Number of bins; a power of two.
BINS = 128
#: Bits of a non-negative hash below the bin number.
_LOW = 63 - (BINS.bit_length() - 1)
_REST = (1 << _LOW) - 1
_BYTE = 255


def _bin(value: Column) -> Column:
    return F.shiftright(value, _LOW)


def _smallest(hashes: Column) -> Column:
    """One value per bin in order: its smallest hash, or all ones below the bin number if it is empty."""
    empty = F.transform(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")),
                        lambda b: F.shiftleft(b, _LOW).bitwiseOR(F.lit(_REST)))
    held = F.transform(hashes, lambda h: h.bitwiseAND(F.lit((1 << 63) - 1)))
    return let(F.sort_array(F.concat(held, empty)), lambda s: F.filter(
        s, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(s, i - 1)))))


def _is_filled(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_REST)) != F.lit(_REST)


def _densified(bins: Column) -> Column:
    """The stored byte of each bin; an empty bin takes that of the filled bin with the least pair hash."""
    def byte(value: Column, filled: Column) -> Column:
        ranked = F.transform(filled, lambda f: F.xxhash64(_bin(value), _bin(f))
                             .bitwiseAND(F.lit(~_BYTE)).bitwiseOR(f.bitwiseAND(F.lit(_BYTE))))
        return F.when(_is_filled(value), value).otherwise(F.array_min(ranked)).bitwiseAND(F.lit(_BYTE))

    return let(F.filter(bins, _is_filled), lambda filled: F.transform(bins, lambda v: byte(v, filled)))


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """The text's fingerprint, two hex digits per bin; empty for a text without words or null.

    Equal word sequences have equal fingerprints.
    """
    def packed(hashes: Column) -> Column:
        digits = let(_smallest(hashes), lambda bins: F.transform(
            _densified(bins), lambda v: F.lower(F.lpad(F.hex(v), 2, "0"))))
        return F.when(F.size(hashes) == 0, F.lit("")).otherwise(F.array_join(digits, ""))

    return let(shingle_hashes(text, width), packed)


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, from 0 to 1.

    Unlike bins agree in their low byte once in 256 times; the share of equal bins is
    corrected for it.  Two empty fingerprints are alike, an empty and a filled one are not.
    """
    def pairs(f: Column) -> Column:
        return F.regexp_extract_all(f, F.lit(".."), F.lit(0))

    equal = F.size(F.filter(F.zip_with(pairs(one), pairs(other), lambda a, b: a == b), lambda same: same))
    chance = 1.0 / (_BYTE + 1)
    estimate = (equal / F.lit(float(BINS)) - chance) / (1.0 - chance)
    return (F.when(one == other, F.lit(1.0))
            .when((one == "") | (other == ""), F.lit(0.0))
            .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), estimate))))
