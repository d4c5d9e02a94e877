"""Mix data sources to target weights using Pareto order sampling.

A source whose target is 2.4 times its size contributes two full copies of every document, plus a sample for the
remainder. For that sample, each document has an inclusion probability ``p`` and a uniform random number ``u``, and is
ranked by ``(u / (1 - u)) / (p / (1 - p))``. The lowest ranks are selected until the sample reaches its word budget.

Only the cutoff rank for each source needs to be computed. This uses a histogram of ranks and a sort of a single bin,
which avoids sorting an entire source or shuffling any text.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backglance.llm.tasks import materialize
from backglance.sources.storage import create_small_dataframe

Source = str | None

_MAX_PROBABILITY = 1 - 1e-15
_QUOTA_SCHEMA = """source string, source_size bigint, target double, whole int, remainder double, rate double,
    resolution double"""


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")


def allocate_quotas(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_copies: int,
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, capping each source at ``max_copies`` times its size and redistributing excess."""
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [
        source for source in weights if weights[source] > 0 and source in sizes
    ]
    remaining_weight = math.fsum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        share = budget * weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(share, max_copies * sizes[source]))
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


class Mixture:
    """Determines how many times each row of ``docs`` (``doc_id``, ``text``, ``source``) appears in a data mixture.

    The mixture has ``scale`` times the word count of the sources in ``weights``. Other sources are excluded, and the
    key None refers to the null source. Each source's word count is within half a document of its target, and no
    document appears more than ``max_copies`` times. Inclusion probabilities are proportional to
    ``size ** length_bias``: 0 samples uniformly within a source, and 1 samples in proportion to size.

    Sampling is deterministic given ``seed``, ids and sizes. Rows with the same source, id (including null) and size
    tie, and are included or excluded together. Null and blank texts have size 0 and appear only in the full copies.
    Long texts are counted without truncation. Empty input produces an empty mixture.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Mapping[Source, float],
        scale: float = 1.0,
        max_copies: int = 3,
        length_bias: float = 0.0,
        seed: int = 0,
    ):
        if not all(
            0 <= value < math.inf
            for value in (scale, max_copies, length_bias, *weights.values())
        ):
            raise ValueError(
                "weights, scale, max_copies and length_bias must be finite and not negative"
            )
        self._seed = seed
        self._preference = F.pow("size", F.lit(length_bias))
        self._rows = docs.select(
            F.struct("*").alias("row"),
            "doc_id",
            F.col("source").cast("string"),
            word_count().alias("size"),
        )
        self._sizes = materialize(self._rows.drop("row"), "sizes")
        quotas = self._quotas(weights, scale, max_copies)
        self._cut_quotas = materialize(
            _join_source_lookup(quotas, self._cut_offs(quotas), "left"), "quotas"
        )

    def plan(self) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        Columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words contributed), ``copies`` and
        ``source``. ``source_size`` is null for sources without a weight.
        """
        return self._with_copies(self._sizes).select(
            "doc_id",
            "size",
            "source_size",
            F.coalesce("target", F.lit(0.0)).alias("target"),
            (F.col("size") * F.col("copies")).alias("taken"),
            "copies",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the rows of ``docs`` unchanged, each repeated according to its copy count."""
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return self._with_copies(self._rows).select("row", repeats).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        is_sampled = F.coalesce(self._log_rank() < F.col("cut_off"), F.lit(False))
        copies = F.coalesce("whole", F.lit(0)) + is_sampled.cast("int")
        return _join_source_lookup(df, self._cut_quotas, "left").withColumn(
            "copies", copies
        )

    def _log_rank(self) -> Column:
        """Return the log of the Pareto rank, or null for documents that cannot be sampled."""
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(self._seed), "doc_id", "size"), 12
        )
        p_inclusion = F.least(F.col("rate") * self._preference, F.lit(_MAX_PROBABILITY))
        return F.when(
            (F.col("size") > 0) & (F.col("rate") > 0),
            _log_odds((hash_bits + 0.5) / 2**52) - _log_odds(p_inclusion),
        )

    def _quotas(
        self, weights: Mapping[Source, float], scale: float, max_copies: int
    ) -> DataFrame:
        """Compute one quota row per weighted source.

        ``rate`` scales document sampling weights to inclusion probabilities that yield ``remainder`` expected words.
        """
        spark = self._sizes.sparkSession
        included_docs = _join_source_lookup(
            self._sizes,
            create_small_dataframe(
                spark, [[source] for source in weights], "source string"
            ),
            "semi",
        )
        totals = included_docs.groupBy("source").agg(
            F.sum("size"), F.sum(F.col("size") * self._preference), F.count("*")
        )
        source_stats = totals.collect()
        sizes = {source: size for source, size, _, _ in source_stats}
        targets = allocate_quotas(
            sizes, weights, scale * sum(sizes.values()), max_copies
        )
        quotas = []
        for source, size, weighted_size, count in source_stats:
            full_copies, remainder = divmod(targets[source], size or 1)
            # Scale with roughly sqrt(count) to keep both the number of bins and the documents per bin small.
            resolution = 2.0 ** (count.bit_length() // 2 - 2)
            rate = remainder / (weighted_size or 1)
            quotas.append(
                (
                    source,
                    size,
                    targets[source],
                    int(full_copies),
                    remainder,
                    rate,
                    resolution,
                )
            )
        return create_small_dataframe(spark, quotas, _QUOTA_SCHEMA)

    def _cut_offs(self, quotas: DataFrame) -> DataFrame:
        """Compute the exclusive rank cutoff for each sampled source."""
        ranked = (
            _join_source_lookup(self._sizes, quotas, "inner")
            .withColumn("rank", self._log_rank())
            .dropna(subset="rank")
        )
        binned = ranked.withColumn("bin", F.floor(F.col("rank") * F.col("resolution")))
        remainder = F.col("remainder")
        words = F.col("words")
        preceding_words = F.col("before")
        cutoff_bins = _cumulative_word_counts(binned, "bin").filter(
            (preceding_words <= remainder) & (preceding_words + words > remainder)
        )
        cutoff_bins = cutoff_bins.select(
            "source",
            F.col("bin").alias("last_bin"),
            (remainder - preceding_words).alias("remainder"),
        )

        cutoff_bin_docs = _join_source_lookup(
            binned.drop("remainder"), cutoff_bins, "inner"
        ).filter("bin = last_bin")
        with_bin_end = cutoff_bin_docs.withColumn(
            "bin_end", (F.col("bin") + 1) / F.col("resolution")
        )
        cutoff_candidate = F.when(
            preceding_words + words / 2 > remainder, F.col("rank")
        ).otherwise(F.col("bin_end"))
        return (
            _cumulative_word_counts(with_bin_end, "rank", "bin_end")
            .groupBy("source")
            .agg(F.min(cutoff_candidate).alias("cut_off"))
        )


def _cumulative_word_counts(
    df: DataFrame, order_column: str, *extra_columns: str
) -> DataFrame:
    """Sum ``words`` by source and ``order_column``, with the exclusive running total per source in ``before``."""
    word_counts = df.groupBy("source", "remainder", order_column, *extra_columns).agg(
        F.sum("size").alias("words")
    )
    return word_counts.withColumn(
        "before",
        F.sum("words").over(Window.partitionBy("source").orderBy(order_column))
        - F.col("words"),
    )


def _join_source_lookup(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Null-safe join on ``source``. ``lookup`` has at most one row per weighted source, so it is safe to broadcast."""
    broadcast_lookup = F.broadcast(lookup.withColumnRenamed("source", "key"))
    return df.join(
        broadcast_lookup, F.col("source").eqNullSafe(F.col("key")), how
    ).drop("key")


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
