"""Exact Jaccard similarity self-join of documents on their word shingles.

Documents whose prefix contains only unique shingles are pruned, identical texts are deduplicated, and
the rest are joined on their adaptive prefix tokens (see `prefix_filter`). Shingles are compared by
64-bit hash. Match and candidate lists are never truncated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import column
from loanloom.llm.components import connected_components
from loanloom.llm.frames import make_unique_column_name, working_tables
from loanloom.llm.prefix_filter import PrefixFilter
from loanloom.llm.shingles import symmetric_difference_lower_bound, build_shingle_set
from loanloom.operators.skew import salted_join
from loanloom.runtime import materialize

# Leader clustering stops once at most this many candidate pairs per posting remain.
PAIRS_PER_POSTING = 16
# Comparing this many pairs costs about as much as shuffling one row.
PAIRS_PER_ROW = 256
# Ratio between the lower bounds of consecutive set-size buckets. Each spans two steps, so adjacent buckets overlap.
SIZE_BUCKET_RATIO = 1.1


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    The threshold is inclusive. Texts are never truncated; see `build_shingle_set` for short texts. Null and
    empty texts match nothing, not even each other. Ids are integers, and rows with a null id are skipped.
    Rows that share an id are treated as one document, represented by the text with the smallest MD5. Other
    columns are ignored regardless of their names, and empty input produces empty output.
    """

    threshold: float = 0.75
    width: int = 5
    max_level: int = 8
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similarity edges between distinct texts, and the mapping from documents to nodes.

        Edges are (`node`, `other`, `intersection`, `union`), where a node is the smallest id with a given
        text. The mapping is (id, `n_shingles`, `node`). The edge count is quadratic in the size of a
        near-duplicate cluster; use `classes` to avoid that cost.
        """
        with working_tables(docs.sparkSession) as persist_result:
            members, shingle_sets = self._distinct_sets(docs)
            index = _InvertedIndex.of(
                self._filter.postings(shingle_sets).withColumn(
                    "class", F.col("entry.node")
                )
            )
            edges = persist_result(
                self._links(self._across_classes(index, shingle_sets), shingle_sets),
                "links",
            )
            return edges, persist_result(
                members.toDF(self.id_column, "n_shingles", "node"), "members"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per id with `n_shingles` and `component_id`, the smallest id in its connected component.

        Pairs that are already connected can be skipped, so each document is first compared with one leader per
        prefix token, which clusters large groups of near duplicates in linear time. All remaining cross-class
        pairs are then checked, which makes the result exact.
        """
        with working_tables(docs.sparkSession) as persist_result:
            members, shingle_sets = self._distinct_sets(docs)
            postings = self._filter.postings(shingle_sets).withColumn(
                "class", F.col("entry.node")
            )
            postings = materialize(postings, "postings")
            components, remaining_pairs = (
                shingle_sets.select("node", "node").limit(0),
                math.inf,
            )
            for iteration in count():
                components = self._merged(
                    components, self._with_leaders(postings, iteration), shingle_sets
                )
                index = _InvertedIndex.of(_label_postings(postings, components))
                previous_pairs, (remaining_pairs, remaining_postings) = (
                    remaining_pairs,
                    index.work(),
                )
                if (
                    remaining_pairs <= PAIRS_PER_POSTING * remaining_postings
                    or remaining_pairs > previous_pairs / 2
                ):
                    break
                postings = index.postings.select("token", "entry", "class")
            components = self._merged(
                components, self._across_classes(index, shingle_sets), shingle_sets
            )
            labelled = salted_join(
                members, components, ["node"], ["id"], "left", counts=shingle_sets
            )
            result = labelled.select("id", "size", F.coalesce("component", "node"))
            return persist_result(
                result.toDF(self.id_column, "n_shingles", "component_id"),
                "similarity-classes",
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the rows of the document with the smallest id in each class, plus rows with a null id.

        Rows with the same id and text are deduplicated to one.
        """
        duplicates = (
            self.classes(docs).toDF("id", "size", "first").filter("id != first")
        )
        dup_id_col = make_unique_column_name(docs, "dropped")
        digest_col = make_unique_column_name(docs, "digest")
        retained = docs.join(
            duplicates.select(F.col("id").alias(dup_id_col)),
            self._id == F.col(dup_id_col),
            "anti",
        )
        return (
            retained.withColumn(digest_col, self._digest)
            .dropDuplicates([self.id_column, digest_col])
            .drop(digest_col)
        )

    @property
    def _filter(self) -> PrefixFilter:
        return PrefixFilter(
            Fraction(self.threshold).limit_denominator(10**6), self.max_level
        )

    @property
    def _id(self) -> Column:
        return column(self.id_column).cast("long")

    @property
    def _text(self) -> Column:
        return column(self.text_column).cast("string")

    @property
    def _digest(self) -> Column:
        return F.unhex(F.md5(F.coalesce(self._text, F.lit(""))))

    def _distinct_sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return (`id`, `size`, `node`) per document, and the shingle set and `count` of each candidate node."""
        texts = (
            docs.select(self._id, self._digest, self._text)
            .toDF("id", "digest", "text")
            .dropna(subset="id")
        )
        digests = texts.groupBy("id").agg(
            F.min("digest").alias("digest"), F.count("*").alias("rows")
        )
        screened = digests.join(self._loners(texts), "id", "left")
        singleton_size = F.when(F.col("rows") == 1, F.col("size")).alias("size")
        screened = materialize(
            screened.select("id", "digest", singleton_size), "screened"
        )

        candidates = screened.filter("size IS NULL").select("id", "digest")
        canonical_ids = candidates.groupBy("digest").agg(
            F.min("id").alias("id"), F.count("*").alias("count")
        )
        distinct_texts = texts.join(canonical_ids, ["id", "digest"]).dropDuplicates(
            ["id", "digest"]
        )
        shingled = distinct_texts.withColumn(
            "set", build_shingle_set(F.col("text"), self.width)
        )
        shingle_sets = materialize(
            shingled.select(F.col("id").alias("node"), "digest", "count", "set.*"),
            "shingle-sets",
        )

        joined = salted_join(
            candidates,
            shingle_sets.select("digest", "node", "size"),
            ["digest"],
            ["id"],
            counts=shingle_sets,
        )
        node = (
            F.when(F.col("size") > 0, F.col("node"))
            .otherwise(F.col("id"))
            .alias("node")
        )
        members = joined.select("id", "size", node).union(
            screened.dropna(subset="size").select("id", "size", "id")
        )
        return members, shingle_sets.drop("digest")

    def _loners(self, texts: DataFrame) -> DataFrame:
        """Return the `id` and `size` of documents with too many unique shingles to match any other document.

        Counting document frequencies over part of the shingle hash range is usually enough to prove this.
        Documents for which the check is inconclusive go through the full join.
        """
        sample = build_shingle_set(
            F.col("text"), self.width, hash_share=1.5 * (1 - self.threshold)
        )
        tokens = texts.select("id", sample.alias("set")).selectExpr(
            "id", "set.size", "explode(set.shingles) AS token"
        )
        size = F.min("size").alias("size")
        doc_frequencies = tokens.groupBy("token").agg(
            F.min("id").alias("id"), size, F.count("*").alias("holders")
        )
        unique_counts = (
            doc_frequencies.filter("holders = 1")
            .groupBy("id")
            .agg(size, F.count("*").alias("own"))
        )
        return unique_counts.filter(
            F.col("size") - F.col("own") < self._filter.least_overlap(F.col("size"))
        ).drop("own")

    def _links(self, posting_pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        return self._filter.verify(self._filter.candidates(posting_pairs), shingle_sets)

    def _merged(
        self, components: DataFrame, posting_pairs: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        return connected_components(
            self._links(posting_pairs, shingle_sets)
            .select("node", "other")
            .union(components)
        )

    def _with_leaders(self, postings: DataFrame, iteration: int) -> DataFrame:
        """Pair each posting with a leader for its token, skipping pairs in the same class.

        The first iteration picks the set with the largest possible match size, which is near the centre of a cluster
        of near duplicates. The second applies that rule per size bucket, and later ones pick leaders pseudo-randomly.
        """
        bucket = F.floor(F.log(SIZE_BUCKET_RATIO, "entry.size"))
        bucketed = postings.withColumn(
            "band", F.explode(F.array(bucket, bucket + 1)) if iteration else F.lit(0)
        )
        rank = (
            -self._filter.largest_partner(F.col("entry"))
            if iteration < 2
            else F.xxhash64(F.lit(iteration), "class")
        )
        leader = F.min(F.struct(rank.alias("rank"), "entry", "class")).alias("leader")
        join_keys = ["token", "band"]
        leaders = bucketed.groupBy(*join_keys).agg(leader, F.count("*").alias("count"))
        leaders = materialize(leaders.filter("count > 1"), "leaders")
        joined = salted_join(
            bucketed, leaders.drop("count"), join_keys, ["entry"], counts=leaders
        )
        return joined.filter("class != leader.class").selectExpr(
            "entry", "leader.entry AS other"
        )

    def _across_classes(
        self, index: _InvertedIndex, shingle_sets: DataFrame
    ) -> DataFrame:
        """Return each cross-class pair of a token's postings once. Long posting lists are split across tasks.

        Pairs whose parity sketches prove that they differ in too many shingles are pruned inside the join.
        """
        sketched = index.postings.join(
            shingle_sets.select("node", "parity"), F.col("entry.node") == F.col("node")
        )
        minority = sketched.filter("class != major").selectExpr(
            "token", "entry AS other", "struct(class, parity) AS its"
        )
        token_costs = index.tokens.withColumn("count", F.col("count") / PAIRS_PER_ROW)
        joined = salted_join(
            sketched, minority, ["token"], ["entry"], counts=token_costs
        )
        sizes = F.col("entry.size"), F.col("other.size")
        max_difference = sum(sizes) - 2 * self._filter.pair_overlap(*sizes)
        is_candidate = (
            symmetric_difference_lower_bound(F.col("parity"), F.col("its.parity"))
            <= max_difference
        )
        return (
            joined.filter("class = major OR class < its.class")
            .filter(is_candidate)
            .select("entry", "other")
        )


def _label_postings(postings: DataFrame, components: DataFrame) -> DataFrame:
    joined = postings.join(components, F.col("entry.node") == F.col("node"), "left")
    return joined.select(
        "token", "entry", F.coalesce("component", "entry.node").alias("class")
    )


@dataclass(frozen=True)
class _InvertedIndex:
    """Inverted index of the prefix `tokens` shared by multiple classes, with their `postings`.

    A token's `count` is the number of pairs to compare, excluding those within its largest class (`major`).
    """

    tokens: DataFrame
    postings: DataFrame

    @classmethod
    def of(cls, labelled_postings: DataFrame) -> _InvertedIndex:
        class_counts = labelled_postings.groupBy("token", "class").agg(
            F.count("*").alias("members")
        )
        tokens = class_counts.groupBy("token").agg(
            F.max_by("class", "members").alias("major"),
            F.sum("members").alias("length"),
            (
                (F.sum("members") - F.max("members")) * F.sum("members").cast("double")
            ).alias("count"),
        )
        tokens = materialize(tokens.filter("count > 0"), "open-tokens")
        lengths = tokens.select("token", F.col("length").alias("count"))
        postings = salted_join(
            labelled_postings,
            tokens.select("token", "major"),
            ["token"],
            ["entry"],
            counts=lengths,
        )
        return cls(tokens, materialize(postings, "open-postings"))

    def work(self) -> tuple[float, int]:
        """Return the number of pairs to compare and the number of postings."""
        n_pairs, n_postings = self.tokens.agg(F.sum("count"), F.sum("length")).first()
        return n_pairs or 0, n_postings or 0
