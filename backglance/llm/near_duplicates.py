"""Near-duplicate document detection using MinHash LSH with tensored banding.

Each document gets a few small collections of min-hashes, each hashed into a half key. Every pair of collections forms
the key of one LSH table, so 60 min-hashes serve 190 tables of six hashes, where standard banding would need 1,140.
Documents that share a table key are candidates, and are linked only after verification on their full shingle sets.

Buckets are never expanded into all pairs. Members are first compared with the bucket head (its smallest id), which
resolves a group of duplicates in linear time. When a member does not match the head, an exact filter finds the
documents that could still connect two components, and these are compared in tiles (block pairs) of bounded size. The
resulting connected components are the same as if every candidate pair had been verified.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from backglance.llm.components import connected_components
from backglance.llm.tasks import (
    broadcast_if_small,
    map_blocks,
    map_groups,
    numbers,
    materialize,
    select_texts,
    rows_to_columns,
    exclude_doc_ids,
)
from backglance.llm.words import (
    LOWER_CASE_TABLE,
    Ragged,
    hash_multipliers,
    find_in_sorted,
    splitmix64,
    hash_shingles,
    split_words,
)
from backglance.operators.skew import join_to_aggregate

# Fixed weight added to each document's shingle count, so that tiles of very short texts also stay bounded.
_ROW_OVERHEAD = 64


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets (``shingle_words`` consecutive words each) is at least ``threshold``. Shingles are
    compared by 64-bit hash. A tile holds two blocks of about ``block_shingles``, which only affects performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    collections: int = 20
    collection_hashes: int = 3
    block_shingles: int = 400_000

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.collections < 2
            or min(self.shingle_words, self.collection_hashes) < 1
        ):
            raise ValueError(f"unusable settings: {self}")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that a pair shares no table key: by default 1.3e-5 at 0.8 and 2.5e-10 at 0.9."""
        match_prob = similarity**self.collection_hashes
        return (1 - match_prob) ** (self.collections - 1) * (
            1 - match_prob + self.collections * match_prob
        )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that a pair exactly at the threshold is linked."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def is_link(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        numerator, denominator = self.ratio
        return overlap * denominator >= (size_sum - overlap) * numerator

    def sets(self, texts: pa.Array) -> Ragged:
        return hash_shingles(
            split_words(texts, LOWER_CASE_TABLE).hashes, self.shingle_words
        ).counted()[0]

    def half_keys(self, shingle_sets: Ragged) -> np.ndarray:
        """Compute half keys, with one row per set and one column per collection. Empty sets get zeros."""
        non_empty = shingle_sets.lengths > 0
        keys = np.zeros((len(shingle_sets), self.collections), np.uint64)
        for i, multiplier in enumerate(
            hash_multipliers(self.collections * self.collection_hashes)
        ):
            min_hashes = np.minimum.reduceat(
                shingle_sets.values * multiplier, shingle_sets.bounds[:-1][non_empty]
            )
            keys[non_empty, i // self.collection_hashes] += splitmix64(
                min_hashes ^ multiplier
            )
        return keys.view(np.int64)


def cluster_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near-duplicates and return one row per document.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``.

    A text shorter than a shingle counts as one shingle. Null and blank texts have no shingles and are never linked.
    Long texts are not truncated. Rows with a null id are dropped. Rows that share an id are deduplicated to the text
    with the lowest hash. Empty input returns no rows.
    """
    texts = select_texts(docs).withColumn("version", F.xxhash64("text"))
    schema = "doc_id bigint, version bigint, n_shingles bigint, digest binary, halves array<bigint>"
    versions = map_blocks(texts, partial(_compute_signatures, minhash), schema)
    deduplicated = versions.groupBy("doc_id").agg(
        F.min(F.struct(*versions.columns[1:])).alias("row")
    )
    signatures = materialize(deduplicated.select("doc_id", "row.*"), "signatures")

    by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
    representatives = by_digest.agg(
        F.min(F.struct("doc_id", "version", "halves")).alias("row")
    )
    distinct_sets = materialize(
        representatives.select("digest", "row.*"), "distinct-sets"
    )
    candidates = materialize(_filter_shared_half_keys(distinct_sets), "candidates")
    candidate_keys = broadcast_if_small(candidates.select("doc_id", "version"))
    candidate_texts = (
        texts.join(candidate_keys, ["doc_id", "version"], "semi")
        .drop("version")
        .dropDuplicates(["doc_id"])
    )
    components = _cluster_candidates(
        candidates, materialize(candidate_texts, "candidate-texts"), minhash
    )

    digest_components = _with_component(distinct_sets, components).select(
        "digest", "component"
    )
    component_id = F.coalesce("component", "doc_id")
    return signatures.join(digest_components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each cluster. Rows with a null id or no words are kept."""
    return exclude_doc_ids(
        docs, cluster_near_duplicates(docs, minhash).filter("NOT kept")
    )


def _filter_shared_half_keys(distinct_sets: DataFrame) -> DataFrame:
    """Return the documents that could share a table key, with their shared half keys. This prunes most documents."""
    half_keys = distinct_sets.select(
        "doc_id", "version", F.explode("halves").alias("half")
    )
    shared_keys = half_keys.groupBy("half").count().filter("count > 1").select("half")
    by_doc = join_to_aggregate(half_keys, shared_keys, "half").groupBy(
        "doc_id", "version"
    )
    return by_doc.agg(F.sort_array(F.collect_list("half")).alias("halves")).filter(
        F.size("halves") > 1
    )


def _cluster_candidates(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return ``node`` and ``component`` for each candidate with at least one verified link."""
    pairs = (
        _assign_bucket_heads(candidates)
        .join(texts.toDF("head", "head_text"), "head")
        .join(texts, "doc_id")
    )
    checked = map_blocks(
        pairs,
        partial(_verify_pairs, minhash),
        "head bigint, doc_id bigint, linked boolean",
    )
    checked = materialize(checked, "checked-pairs")
    components = connected_components(checked.filter("linked").select("head", "doc_id"))

    failed_heads = checked.filter("NOT linked").select("head")
    if failed_heads.isEmpty():
        return components
    members = join_to_aggregate(checked, failed_heads.distinct(), "head").select(
        F.explode(F.array("head", "doc_id"))
    )
    unresolved = _with_component(
        texts.join(members.toDF("doc_id").distinct(), "doc_id"), components
    )
    unresolved = materialize(unresolved, "unsettled")
    # Materialize, because Spark won't split a skewed group in a join whose partitioning the next step could reuse.
    groups = materialize(_build_candidate_groups(unresolved, minhash), "families")
    tiles = _build_block_pairs(groups, unresolved, minhash.block_shingles)
    extra_edges = map_groups(
        tiles,
        ["family", "low", "high"],
        partial(_verify_block_pair, minhash),
        "a bigint, b bigint",
    )
    return connected_components(components.union(extra_edges))


def _assign_bucket_heads(candidates: DataFrame) -> DataFrame:
    """Pair each document with the ``head`` (smallest id) of every LSH bucket it belongs to."""
    left_keys = candidates.select(
        "doc_id", "halves", F.posexplode("halves").alias("place", "left")
    )
    right_keys = F.slice("halves", F.col("place") + 2, F.size("halves"))
    key_pairs = left_keys.select("doc_id", "left", F.explode(right_keys).alias("right"))
    entries = key_pairs.select("doc_id", F.xxhash64("left", "right").alias("key"))
    buckets = entries.groupBy("key").agg(
        F.min("doc_id").alias("head"), F.count("*").alias("size")
    )
    with_head = join_to_aggregate(entries, buckets.filter("size > 1"), "key")
    return with_head.filter("doc_id != head").select("head", "doc_id").distinct()


def _build_candidate_groups(unresolved: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign documents to groups (``family``) so that every cross-component link falls within one group.

    Such a link depends on shingles that occur in multiple components, which allows prefix filtering: with those
    shingles sorted by document frequency, a linked pair's rarest common shingle is in both prefixes. Documents that
    share only boilerplate have too few cross-component shingles and are pruned.

    A document's remaining shingles are ``private`` and only enlarge the union of any such pair. A document is also
    pruned if its private count plus the group's minimum is too high, which avoids comparing pages of one template.
    """
    schema = "doc_id bigint, component bigint, size bigint, shingle bigint"
    doc_shingles = map_blocks(unresolved, partial(_explode_shingles, minhash), schema)
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        (F.min("component") != F.max("component")).alias("crosses"),
    )
    cross_component = join_to_aggregate(
        doc_shingles, shingle_stats.filter("crosses"), "shingle"
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ]
    per_doc = cross_component.groupBy("doc_id", "component", "size").agg(
        by_frequency.alias("rarest")
    )
    numerator, denominator = minhash.ratio
    slack = F.size("rarest") - F.expr(
        f"int((size * {numerator} + {denominator - 1}) div {denominator})"
    )
    size = F.col("size")
    prefix = F.slice("rarest", 1, slack + 1)
    prefix_cols = {
        "private": size - F.size("rarest"),
        "node": F.col("rarest")[0],
        "rarest": prefix,
    }
    prefixes = materialize(
        per_doc.filter(slack >= 0).withColumns(prefix_cols), "prefixes"
    )
    groups = connected_components(
        prefixes.select("node", F.explode("rarest")).distinct()
    ).toDF("node", "family")

    members = prefixes.join(broadcast_if_small(groups), "node")
    min_private = members.groupBy("family").agg(F.min("private").alias("fewest"))
    may_link = (size - F.col("private")) * denominator >= (
        size + F.col("fewest")
    ) * numerator
    weight = (size + _ROW_OVERHEAD).alias("weight")
    return (
        join_to_aggregate(members, min_private, "family")
        .filter(may_link)
        .select("doc_id", "component", "family", weight)
    )


def _build_block_pairs(
    members: DataFrame, unresolved: DataFrame, block_shingles: int
) -> DataFrame:
    """Split each group into blocks and pair them, skipping pairs within the group's highest-weight component."""
    component_weights = members.groupBy("family", "component").agg(
        F.sum("weight").alias("weight")
    )
    block_counts = component_weights.groupBy("family").agg(
        F.max(F.struct("weight", "component"))["component"].alias("main"),
        F.ceil(F.max("weight") / block_shingles).alias("main_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "other_blocks"
        ),
    )
    with_counts = join_to_aggregate(
        members, block_counts.filter("other_blocks > 0"), "family"
    )
    is_main = F.col("component") == F.col("main")
    n_other = F.col("other_blocks")
    n_main = F.col("main_blocks")
    doc_hash = F.xxhash64("doc_id")
    replicated = with_counts.join(unresolved.drop("component"), "doc_id").select(
        "family",
        "component",
        "text",
        is_main.alias("is_main"),
        F.when(is_main, n_other + F.pmod(doc_hash, n_main))
        .otherwise(F.pmod(doc_hash, n_other))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0), F.when(is_main, n_other).otherwise(n_other + n_main) - 1
            )
        ).alias("partner"),
    )
    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return replicated.filter("block != partner").withColumns(tile_keys)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(
        broadcast_if_small(components.toDF("doc_id", "component")), "doc_id", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _compute_signatures(minhash: MinHash, block: pa.RecordBatch) -> list:
    sets = minhash.sets(block["text"])
    half_keys = Ragged(
        minhash.half_keys(sets).ravel(), np.arange(len(sets) + 1) * minhash.collections
    )
    return [
        block["doc_id"],
        block["version"],
        sets.lengths,
        list(map(xxh3_128_digest, sets)),
        half_keys.to_arrow(),
    ]


def _explode_shingles(minhash: MinHash, block: pa.RecordBatch) -> list:
    sets = minhash.sets(block["text"])
    rows = sets.rows
    return [
        block["doc_id"].take(rows),
        block["component"].take(rows),
        sets.lengths[rows],
        sets.values.view(np.int64),
    ]


def _verify_pairs(minhash: MinHash, block: pa.RecordBatch) -> list:
    heads = minhash.sets(block["head_text"])
    members = minhash.sets(block["text"])
    overlap = np.array(
        [
            np.count_nonzero(find_in_sorted(head, member) >= 0)
            for head, member in zip(heads, members)
        ]
    )
    return [
        block["head"],
        block["doc_id"],
        minhash.is_link(overlap, heads.lengths + members.lengths),
    ]


def _verify_block_pair(minhash: MinHash, tile: pa.RecordBatch) -> list:
    """Verify a tile's candidate pairs and return enough edges to connect all the components they link."""
    sets = minhash.sets(tile["text"])
    half_keys = minhash.half_keys(sets)
    sizes = sets.lengths
    _, codes, doc_freq = np.unique(sets.values, return_inverse=True, return_counts=True)
    encoded = Ragged(codes, sets.bounds)
    shared_counts = Ragged(doc_freq[codes] > 1, sets.bounds).sums()
    component = numbers(tile["component"]).copy()
    pending = np.ones(len(sets), bool)
    in_doc, edges = np.zeros(len(doc_freq), bool), []
    for doc in np.flatnonzero(~numbers(tile["is_main"])):
        pending[doc] = False
        may_link = minhash.is_link(
            np.minimum(shared_counts, shared_counts[doc]), sizes + sizes[doc]
        )
        candidates = np.flatnonzero(pending & may_link & (component != component[doc]))
        candidates = candidates[
            np.count_nonzero(half_keys[candidates] == half_keys[doc], axis=1) >= 2
        ]
        candidate_sets = encoded.take(candidates)
        in_doc[encoded[doc]] = True
        overlap = np.add.reduceat(
            in_doc[candidate_sets.values], candidate_sets.bounds[:-1]
        )
        in_doc[encoded[doc]] = False
        linked_components = np.unique(
            component[
                candidates[minhash.is_link(overlap, sizes[candidates] + sizes[doc])]
            ]
        )
        edges += [(component[doc], other) for other in linked_components]
        component[np.isin(component, linked_components)] = component[doc]
    return rows_to_columns(edges)
