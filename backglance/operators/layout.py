"""Map a plan's feature columns to the summaries they require, and pivot those summaries back into columns.

Summaries are computed in long format, one row per point, attribute and window, and pivoted to wide format only at the
end. The work per fact therefore does not grow with the number of attributes, and Spark's plan has the same joins and
shuffles for ten columns as for a thousand.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backglance.functions.aggregates import requires_full_series
from backglance.functions.columns import quote_identifier, named_struct
from backglance.operators.windows import WindowRequest
from backglance.plans.features import FeatureColumn, FeaturePlan

# Placeholder for a column whose aggregate does not apply to its feature, such as the mean of a categorical feature.
NOT_APPLICABLE = "NULL"


class Layout:
    """Deduplicates a plan's sources, windows, statistics and formulas so that each is computed once.

    A source is an (attribute, tombstone) pair. Facts are keyed by the source index instead of the attribute name.
    """

    def __init__(self, plan: FeaturePlan, not_applicable: str | None = NOT_APPLICABLE):
        computed_columns = [column for column in plan if column.formula]
        self.plan = plan
        self.not_applicable = not_applicable
        self.sources = list(dict.fromkeys(map(_source, computed_columns)))
        self.windows = list(dict.fromkeys(column.window for column in computed_columns))
        self.formulas = list(
            dict.fromkeys(column.formula for column in computed_columns)
        )
        required_statistics = dict.fromkeys(
            statistic for formula in self.formulas for statistic in formula.statistics
        )
        self.statistics = {
            f"summary_{index}": statistic
            for index, statistic in enumerate(required_statistics)
        }
        self._slots = sorted(set(map(self._slot_of, computed_columns)))

    @property
    def is_mergeable(self) -> bool:
        """True if every statistic can be computed by merging independent partial aggregates."""
        return not any(map(requires_full_series, self.statistics.values()))

    def is_read(self, window_no: Column) -> Column:
        """Return whether any feature column uses the row's ``source`` over the given window."""
        return self._slot(window_no).isin(self._slots)

    def request(self, keep_points: bool) -> WindowRequest:
        """Build the window aggregation request to run on ``source_facts``."""
        slot_filter = (
            self.is_read
            if len(self._slots) < len(self.sources) * len(self.windows)
            else None
        )
        return WindowRequest(
            self.windows,
            self.statistics,
            ["source"],
            slot_filter,
            keep_points,
            range(len(self.sources)),
        )

    def source_facts(self, facts: DataFrame) -> DataFrame:
        """Filter to the facts the plan uses, add their ``source`` index and set tombstone values to null."""
        source_indices = defaultdict(list)
        for index, (name, _) in enumerate(self.sources):
            source_indices[name].append(index)
        lookup = F.create_map(
            *(F.lit(part) for entry in source_indices.items() for part in entry)
        )
        attribute = F.col("attribute")
        facts = facts.filter(attribute.isin(*source_indices)).withColumn(
            "source", F.explode(lookup[attribute])
        )
        tombstones = [tombstone for _, tombstone in self.sources]
        if not any(tombstones):
            return facts
        is_not_tombstone = ~F.col("value").eqNullSafe(
            F.get(F.lit(tombstones), "source")
        )
        return facts.withColumns(
            {
                name: F.when(is_not_tombstone, F.col(name))
                for name in ("value", "value_num")
            }
        )

    def gather(
        self, summaries: DataFrame, keys: Sequence[str], *extra_aggregates: Column
    ) -> DataFrame:
        """Return one row per key with ``_results``, a map with at most one entry per source and window of the plan."""
        statistic_columns = {
            statistic: F.col(name) for name, statistic in self.statistics.items()
        }
        results = {
            f"formula_{index}": formula.compute(
                *(statistic_columns[statistic] for statistic in formula.statistics)
            )
            for index, formula in enumerate(self.formulas)
        }
        slot = self._slot(F.col("window_no"))
        entry = F.when(slot.isNotNull(), F.struct(slot, named_struct(**results)))
        results_map = F.map_from_entries(F.collect_list("_entry")).alias("_results")
        return (
            summaries.withColumn("_entry", entry)
            .groupBy(*map(quote_identifier, keys))
            .agg(results_map, *extra_aggregates)
        )

    def to_columns(
        self, df: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Select ``passthrough_columns`` followed by the plan's feature columns, extracted from ``_results``."""
        return df.select(
            *map(quote_identifier, passthrough_columns), *map(self._pick, self.plan)
        ).toDF(*passthrough_columns, *self.plan.names)

    def _pick(self, column: FeatureColumn) -> Column:
        formula = column.formula
        if formula is None:
            return F.lit(self.not_applicable).cast("string")
        # A SQL string takes one JVM call where Column operators take ten, which matters with thousands of columns.
        result = F.expr(
            f"_results[{self._slot_of(column)}].formula_{self.formulas.index(formula)}"
        )
        return (
            result
            if formula.empty is None
            else F.coalesce(result, F.lit(formula.empty))
        )

    def _slot(self, window_no: Column) -> Column:
        return F.col("source") * len(self.windows) + window_no

    def _slot_of(self, column: FeatureColumn) -> int:
        return self.sources.index(_source(column)) * len(
            self.windows
        ) + self.windows.index(column.window)


def _source(column: FeatureColumn) -> tuple[str, str | None]:
    return column.feature.attribute, column.feature.tombstone
