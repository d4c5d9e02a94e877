"""Window summaries for skewed entities, with a cost that scales with facts plus labels instead of facts times labels.

Facts are first pre-aggregated map-side into *cells*: partial summaries of facts that no window boundary separates.
Cells are grouped into *scan partitions*, short time ranges of one series scanned forwards or backwards. Each label adds
*probe* rows to look up running summaries. Partitions are independent, so an entity can use as many tasks as it has days.

The calendar is split into *periods* as long as the window (the van Herk/Gil-Werman algorithm). Every window then
consists of four segments, each a running summary that starts at one end of its scan partition::

    window start                  period boundary                       label time
         |<-- rest of day --|<-- whole days --|-- whole days -->|-- start of day -->|

Summaries are never subtracted, so minima and sketches work as well as sums, and old outliers cause no precision loss.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backglance.functions.columns import (
    block_filter_pushdown,
    explode_structs,
    quote_identifier,
    named_struct,
)
from backglance.functions.statistics import Mergeable
from backglance.functions.times import (
    MICROS_PER_DAY,
    ONE_MICROSECOND,
    epoch_days,
    interval_literal,
    epoch_micros,
    start_of_day,
)
from backglance.operators.skew import broadcast_if_small, repartition_fixed_width
from backglance.operators.summaries import (
    merge,
    merge_preceding,
    summarise,
    select_statistic_inputs,
)
from backglance.plans.lookback import Lookback

# Scan directions, stored in the ``way`` column.
FORWARDS, BACKWARDS = 1, -1

# Expands each distinct point to one row per possible series of its entity, adding the series key columns.
PerSeries = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class WindowScan:
    """Splits windows into segments whose partial summaries are to be merged by point, ``window_no`` and series.

    ``series`` lists the key columns that identify a series of facts.
    """

    windows: Sequence[Lookback]
    statistics: Mapping[str, Mergeable]
    series: Sequence[str]

    def cells(self, points: DataFrame, facts: DataFrame) -> DataFrame:
        """Pre-aggregate facts at the coarsest granularity the points allow.

        Each cell has a ``time`` and is flagged for intraday scans (``in_day``), period scans (``in_period``) or both.
        Exact timestamps matter only between a day's first and last window boundary, so an entity with a billion facts
        and daily labels shuffles three cells per day from each task that reads it.
        """

        def build_cell_key(time: Column, in_day: bool, in_period: bool) -> Column:
            return named_struct(
                time=time, in_day=F.lit(in_day), in_period=F.lit(in_period)
            )

        time, day, first_edge, last_edge = map(
            F.col, ("fact_time", "day", "first_edge", "last_edge")
        )
        cell_keys = (
            F.when(
                first_edge.isNull(),
                F.array(build_cell_key(day, in_day=False, in_period=True)),
            )
            .when(
                time < first_edge,
                F.array(build_cell_key(day, in_day=True, in_period=True)),
            )
            .when(
                time > last_edge,
                F.array(
                    build_cell_key(
                        last_edge + interval_literal(ONE_MICROSECOND),
                        in_day=True,
                        in_period=True,
                    )
                ),
            )
            .otherwise(
                F.array(
                    build_cell_key(time, in_day=True, in_period=False),
                    build_cell_key(day, in_day=False, in_period=True),
                )
            )
        )
        inputs = self._with_edges(
            _select_timed_inputs(facts, self.series, self.statistics), points
        )
        keyed_inputs = inputs.select("*", F.inline(cell_keys)).withColumn(
            "near", epoch_days(day) * MICROS_PER_DAY
        )
        return summarise(
            keyed_inputs, ["time", *self.series, "in_day", "in_period"], self.statistics
        )

    def pieces(
        self, points: DataFrame, expand_by_series: PerSeries, cells: DataFrame
    ) -> DataFrame:
        """Return the segment summaries for every window of the distinct ``points`` and each series of their entity."""
        return self._edge_days(points, expand_by_series, cells).unionByName(
            self._whole_days(points, expand_by_series, cells)
        )

    def _edges(self) -> Column:
        """Return a point's window boundaries: its label time, followed by the start of each window."""
        return F.array(
            "label_time", *(window.start("label_time") for window in self.windows)
        )

    def _with_edges(self, inputs: DataFrame, points: DataFrame) -> DataFrame:
        """Add each fact's ``day`` and its entity's first and last window boundary on that day, if any.

        If the daily bounds are too large to broadcast, every fact is treated as on a boundary, which is always safe.
        """
        entity_hash = F.xxhash64("entity").alias("code")
        daily_bounds = broadcast_if_small(
            points.select(entity_hash, F.explode(self._edges()).alias("edge"))
            .groupBy("code", start_of_day("edge").alias("day"))
            .agg(F.min("edge").alias("first_edge"), F.max("edge").alias("last_edge"))
        )
        inputs_with_day = inputs.select(
            "*", entity_hash, start_of_day("fact_time").alias("day")
        )
        if daily_bounds is None:
            return inputs_with_day.withColumns(
                {"first_edge": F.col("fact_time"), "last_edge": F.col("fact_time")}
            )
        return inputs_with_day.join(daily_bounds, ["code", "day"], "left")

    def _edge_days(
        self, points: DataFrame, expand_by_series: PerSeries, cells: DataFrame
    ) -> DataFrame:
        """Summarise the start of the label's day, shared by all windows, and the rest of each window's first day."""
        is_label = F.col("edge_no") == 0
        probes = (
            expand_by_series(points)
            .select("*", F.posexplode(self._edges()).alias("edge_no", "time"))
            .select("*", F.when(is_label, FORWARDS).otherwise(BACKWARDS).alias("way"))
        )
        scan_cells = cells.select(
            *self.series,
            "time",
            *self.statistics,
            _explode_scan_directions(F.col("in_day"))
        )
        window_indices = F.when(
            is_label, F.lit(list(range(len(self.windows))))
        ).otherwise(F.array(F.col("edge_no") - 1))
        keys = dict.fromkeys(map(quote_identifier, [*points.columns, *self.series]))
        probe_summaries = _merge_intraday_cells(
            scan_cells, probes, self.series, self.statistics
        )
        return probe_summaries.select(
            *keys, F.explode(window_indices).alias("window_no"), *self.statistics
        )

    def _whole_days(
        self, points: DataFrame, expand_by_series: PerSeries, cells: DataFrame
    ) -> DataFrame:
        """Summarise the whole days between window boundaries once per label day, since that day's labels share them."""
        join_keys = ["entity", "label_day"]
        direction_col = F.col("way")
        points_with_day = block_filter_pushdown(
            points.select("*", start_of_day("label_time").alias("label_day")),
            "label_day",
        )
        points = repartition_fixed_width(points_with_day, *join_keys)
        label_days = points.select(
            "entity", F.col("label_day").alias("label_time")
        ).distinct()
        boundaries = (
            named_struct(
                window_no=F.lit(window_no),
                way=F.lit(direction),
                period=window.period(boundary),
                time=boundary,
            )
            for window_no, window in enumerate(self.windows)
            for direction, boundary in (
                (BACKWARDS, window.start("label_time")),
                (FORWARDS, F.col("label_time")),
            )
        )
        probes = expand_by_series(label_days).select("*", explode_structs(boundaries))

        periods = F.posexplode(
            F.array(*(window.period("time") for window in self.windows))
        )
        scan_cells = cells.select(
            *self.series,
            "time",
            *self.statistics,
            _explode_scan_directions(F.col("in_period"))
        )
        scan_cells = scan_cells.select("*", periods.alias("window_no", "period"))
        scan_cells, probes = (
            df.withColumn("position", direction_col * epoch_days("time"))
            for df in (scan_cells, probes)
        )
        probe_summaries = merge_preceding(
            scan_cells,
            probes,
            ["period", "window_no", "way", *self.series],
            self.statistics,
        )

        summaries_by_day = repartition_fixed_width(
            probe_summaries.withColumnRenamed("label_time", "label_day"), *join_keys
        )
        whole_days = merge(
            summaries_by_day, ["label_day", "window_no", *self.series], self.statistics
        )
        return points.join(whole_days.hint("merge"), join_keys).drop("label_day")


def scan_days(
    probes: DataFrame, facts: DataFrame, statistics: Mapping[str, Mergeable]
) -> DataFrame:
    """For each probe, summarise its entity's facts over part of one day.

    Probes have the columns ``entity``, ``time``, ``way`` and ``inclusive``. ``FORWARDS`` selects the day's facts before
    ``time`` and ``BACKWARDS`` those after it; ``inclusive`` also selects facts at exactly ``time``.
    """
    cells = summarise(
        _select_timed_inputs(facts, ["entity"], statistics),
        ["entity", "fact_time"],
        statistics,
    )
    scan_cells = cells.withColumnRenamed("fact_time", "time").select(
        "*", _explode_scan_directions(F.lit(True))
    )
    return _merge_intraday_cells(
        scan_cells, probes, ["entity"], statistics, lead=F.col("inclusive").cast("int")
    )


def _merge_intraday_cells(
    scan_cells: DataFrame,
    probes: DataFrame,
    series_keys: Sequence[str],
    statistics: Mapping[str, Mergeable],
    lead: Column | int = 0,
) -> DataFrame:
    """Merge the same-day cells preceding each probe in scan order, after advancing it by ``lead`` microseconds."""
    day = epoch_days("time").alias("day")
    position = F.col("way") * epoch_micros("time")
    positioned_cells = scan_cells.select("*", day, position.alias("position"))
    positioned_probes = probes.select("*", day, (position + lead).alias("position"))
    return merge_preceding(
        positioned_cells, positioned_probes, ["day", "way", *series_keys], statistics
    )


def _select_timed_inputs(
    facts: DataFrame, series_keys: Sequence[str], statistics: Mapping[str, Mergeable]
) -> DataFrame:
    timestamped_facts = block_filter_pushdown(facts, "fact_time").dropna(
        subset="fact_time"
    )
    return select_statistic_inputs(
        timestamped_facts, [*series_keys, "fact_time"], statistics
    )


def _explode_scan_directions(condition: Column) -> Column:
    """Emit a row per scan direction where ``condition`` holds. A filter would be pushed below the shuffle both scans share."""
    return F.explode(F.when(condition, F.lit([FORWARDS, BACKWARDS]))).alias("way")
