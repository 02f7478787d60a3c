"""Adaptive prefix filtering for Jaccard similarity joins (based on Wang, Li and Feng, 2012).

Tokens are sorted in a global order, rarest first. If two sets share `overlap` tokens, the first k of those
lie within the first `size - overlap + k` tokens of each. A prefix that is k - 1 tokens longer than the
standard one can therefore require k shared tokens. Longer prefixes need more lookups but leave fewer pairs
to verify, so each set uses the `level` k with the lowest estimated cost. A pair uses the lower of its levels.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.operators.skew import find_hot_keys, salted_join
from loanloom.runtime import materialize

# Cost of comparing one token during verification, relative to one posting lookup.
VERIFICATION_COST = 0.1


@dataclass(frozen=True)
class PrefixFilter:
    """Stages of a set similarity join over (`node`, `size`, `shingles`) rows at a Jaccard `threshold`."""

    threshold: Fraction
    max_level: int

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap between a set of this size and any similar set."""
        return _multiply_ceil(size, self.threshold)

    def pair_overlap(self, size: Column, other_size: Column) -> Column:
        """Return the exact minimum overlap at which two sets of these sizes meet the threshold."""
        return _multiply_ceil(size + other_size, self.threshold / (1 + self.threshold))

    def largest_partner(self, entry: Column) -> Column:
        """Return the maximum size of a set similar to that of `entry`, assuming they share no earlier token."""
        return (entry["size"] - entry["place"]) * float(1 + 1 / self.threshold) - entry[
            "size"
        ]

    def postings(self, sets: DataFrame) -> DataFrame:
        """Build an inverted index of the prefix tokens that occur in more than one set.

        Each row has a `token` and the `entry` (size, node, place, level) of its set.
        """
        tokens = sets.select("node", "size", F.explode("shingles").alias("token"))
        token_counts = materialize(
            tokens.groupBy("token").count().filter("count > 1"), "token-counts"
        )
        shared_tokens = salted_join(
            tokens, token_counts, ["token"], ["node"], counts=token_counts
        )

        node_window = Window.partitionBy("node")
        running_window = node_window.orderBy("count", "token").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        size, level = F.col("size"), F.col("level")
        # Tokens unique to a set sort first, so only their count is needed.
        position = (
            size
            - F.count("*").over(node_window)
            + F.row_number().over(running_window)
            - 1
        )
        max_prefixes = (
            shared_tokens.withColumn("place", position)
            .withColumn("level", F.col("place") - (size - self.least_overlap(size)) + 1)
            .filter(level <= F.least(self.least_overlap(size), F.lit(self.max_level)))
            .withColumn("lookups", F.sum(F.col("count") - 1).over(running_window))
        )
        # Each candidate accounts for `level` lookups, so there are at most lookups / level candidates.
        cost = F.when(
            level >= 1, F.col("lookups") * (1 + VERIFICATION_COST * size / level)
        )
        prefixes = max_prefixes.withColumn(
            "chosen", F.min_by(level, cost).over(node_window)
        ).filter(level <= F.col("chosen"))
        return prefixes.select(
            "token",
            F.struct("size", "node", "place", F.col("chosen").alias("level")).alias(
                "entry"
            ),
        )

    def candidates(self, token_matches: DataFrame) -> DataFrame:
        """Return the candidate pairs (`node`, `other`) that share enough prefix tokens.

        `token_matches` has one (`entry`, `other`) row per pair and matched token.
        """
        entry, other = F.col("entry"), F.col("other")
        min_matches = F.least(entry["level"], other["level"])
        prefix_offset = min_matches - self.pair_overlap(entry["size"], other["size"])
        in_prefix = (entry["place"] < entry["size"] + prefix_offset) & (
            other["place"] < other["size"] + prefix_offset
        )
        pair_key = F.greatest(entry["node"], other["node"]), F.least(
            entry["node"], other["node"]
        )
        pairs = (
            token_matches.filter(in_prefix)
            .select(*pair_key, min_matches)
            .toDF("node", "other", "needed")
        )
        return (
            pairs.groupBy(*pairs.columns)
            .count()
            .filter("count >= needed")
            .select("node", "other")
        )

    def verify(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the candidates that meet the threshold, with their `intersection` and `union` sizes."""
        pairs = joined = materialize(candidates, "candidates")
        hot_keys = find_hot_keys(
            pairs.select(F.explode(F.array("node", "other"))).groupBy("col").count(),
            ["col"],
        )
        for join_key, other_key in (("node", "other"), ("other", "node")):
            set_lookup = sets.select("node", F.struct("size", "shingles")).toDF(
                join_key, f"{join_key}_set"
            )
            joined = salted_join(
                joined, set_lookup, [join_key], [other_key], hot=hot_keys
            )
        overlap = F.size(
            F.array_intersect("node_set.shingles", "other_set.shingles")
        ).cast("long")
        sizes = F.col("node_set.size"), F.col("other_set.size")
        # A generator is evaluated once per row; a plain column would be recomputed for the filter.
        with_overlap = joined.withColumn("intersection", F.explode(F.array(overlap)))
        similar_pairs = with_overlap.filter(
            F.col("intersection") >= self.pair_overlap(*sizes)
        )
        return similar_pairs.select(
            "node",
            "other",
            "intersection",
            (sum(sizes) - F.col("intersection")).alias("union"),
        )


def _multiply_ceil(value: Column, factor: Fraction) -> Column:
    return F.call_function(
        "div",
        value * factor.numerator + factor.denominator - 1,
        F.lit(factor.denominator),
    )
