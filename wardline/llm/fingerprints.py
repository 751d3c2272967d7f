"""Compact document fingerprints based on one-permutation MinHash, using only built-in Spark expressions.

Each shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its minimum hash (Li, Owen
and Zhang, 2012). An empty bin follows its own probe sequence and borrows from the first non-empty bin
(optimal densification; Shrivastava, 2017). Only the low bits of each bin are stored, and similarity estimates correct
for the resulting random collisions (b-bit MinHash; Li and König, 2010). No shuffle is required.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.llm.expressions import let, shingle_hashes, words

# Number of hash probes before an empty bin falls back to scanning all bins in hash order, which guarantees termination.
DIRECT_PROBES = 16


@dataclass(frozen=True)
class MinHasher:
    """Computes fingerprints of ``bins * bits`` bits over the set of a text's lowercased word shingles."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill 64 bits or more, with bits at most 32"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of the full text, of any length, packed into an array of 64-bit integers.

        The result depends only on the text and is never null. Text shorter than one shingle counts as a single shingle.
        Null, empty and blank texts share one fingerprint, dissimilar to all others. As a column expression, it treats
        duplicate rows identically, cannot collide with other columns, and leaves an empty table empty.
        """
        minima = self._bin_minima(
            shingle_hashes(words(F.lower(text)), self.shingle_words)
        )
        return let(let(minima, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints. Returns null if either is null."""
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = F.lit(lowest_bits if self.bits > 1 else -1).cast("bigint")

        def count_mismatches(left_packed: Column, right_packed: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(left_packed.bitwiseXOR(right_packed), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(reduce(Column.bitwiseOR, shifted).bitwiseAND(mask))

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches),
            F.lit(0),
            lambda acc, count: acc + count,
        )
        collision_probability = 2.0**-self.bits
        estimate = (1 - mismatches / self.bins - collision_probability) / (
            1 - collision_probability
        )
        return let(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null if empty. A sentinel at each bin's end lets one sort find them all."""
        shift = 64 - (self.bins.bit_length() - 1)
        low_mask = (1 << shift) - 1
        bin_indices = F.sequence(F.lit(0).cast("bigint"), F.lit(self.bins - 1))
        sentinels = F.transform(
            bin_indices, lambda bin_idx: F.shiftleft(bin_idx, shift).bitwiseOR(low_mask)
        )

        def first_per_bin(sorted_hashes: Column) -> Column:
            return F.filter(
                sorted_hashes,
                lambda value, i: (i == 0)
                | (F.shiftright(value.bitwiseXOR(sorted_hashes[i - 1]), shift) != 0),
            )

        minima = let(F.sort_array(F.concat(hashes, sentinels)), first_per_bin)
        return F.transform(
            minima, lambda value: F.when(value.bitwiseAND(low_mask) != low_mask, value)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill empty bins. Borrowed values are rehashed with the target bin index to keep collisions independent."""

        def fill_empty_bins(filled_bins: Column) -> Column:
            def borrow_value(bin_idx: Column) -> Column:
                probes = (
                    F.hash(bin_idx, F.lit(attempt)).bitwiseAND(self.bins - 1)
                    for attempt in range(DIRECT_PROBES)
                )
                sort_keys = F.transform(
                    filled_bins,
                    lambda donor: F.shiftleft(F.xxhash64(bin_idx, donor), 32) + donor,
                )
                fallback_bin = (
                    F.array_min(sort_keys).bitwiseAND(self.bins - 1).cast("int")
                )
                return F.xxhash64(
                    F.coalesce(*(minima[probe] for probe in (*probes, fallback_bin))),
                    bin_idx,
                )

            return F.transform(
                minima, lambda value, bin_idx: F.coalesce(value, borrow_value(bin_idx))
            )

        bin_indices = F.sequence(F.lit(0), F.lit(self.bins - 1))
        return let(
            F.filter(bin_indices, lambda bin_idx: minima[bin_idx].isNotNull()),
            fill_empty_bins,
        )

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits
        mask = (1 << self.bits) - 1

        def pack_long(first_bin: Column) -> Column:
            return F.aggregate(
                F.sequence(first_bin, first_bin + (bins_per_long - 1)),
                F.lit(0).cast("bigint"),
                lambda acc, bin_idx: F.shiftleft(acc, self.bits).bitwiseOR(
                    values[bin_idx].bitwiseAND(mask)
                ),
            )

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_long)), pack_long
        )


def as_hex(fingerprint: Column) -> Column:
    """Format a packed fingerprint as a lowercase hex string, with 16 digits per integer."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )
