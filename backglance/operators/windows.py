"""Aggregate the facts in each label point's look-back windows. Every feature is built on this operator.

Points have the columns ``entity`` and ``label_time``; other columns are passed through. Facts have ``entity``,
``fact_time`` and the statistics' input columns. If facts have a ``known_at`` column, each applies only to label
times strictly after it, and no later than its ``known_until`` if that column exists and is not null.

Facts outside the time range of all windows are filtered out at the scan. So are the facts of entities without
labels, if there are many of them.

Most entities are small. They are shuffled once, by entity, and joined to their windows. Skewed entities, whose
fact-label pairs would overload a task, are detected up front and handled by ``window_scan``, which avoids that join.
The same counts set the number of tasks, since Spark would size them by shuffle bytes and miss the join's fan-out.
"""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backglance.functions.aggregates import CHANGE_COUNT, requires_full_series
from backglance.functions.columns import (
    alias_columns,
    all_not_null,
    block_filter_pushdown,
)
from backglance.functions.statistics import PairwiseDistanceSum, Statistic
from backglance.functions.times import epoch_days, date_from_epoch_days, epoch_micros
from backglance.operators.flips import mark_changes, mark_changes_by_day
from backglance.operators.skew import (
    Workload,
    profile_entity_skew,
    repartition_for_tasks,
    salted_join,
    repartition_fixed_width,
    estimate_num_tasks,
)
from backglance.operators.summaries import (
    merge,
    rank_statistic_inputs,
    summarise,
    select_statistic_inputs,
)
from backglance.operators.window_gaps import sum_pairwise_distances
from backglance.operators.window_known import as_known_partial_summaries
from backglance.operators.window_scan import WindowScan
from backglance.plans.lookback import Lookback
from backglance.sources.inputs import POINT_KEYS, in_date_range


@dataclass(frozen=True, eq=False)
class WindowRequest:
    """The named statistics to compute for each window, grouped by the fact columns ``by``.

    ``only`` maps a window index to a predicate on ``by`` that filters out unused combinations. With ``keep_points``,
    every point appears in the result, with null ``by`` columns if necessary.
    ``by_values`` lists all values of a single ``by`` column, if known, which avoids a scan to find them.
    """

    windows: Sequence[Lookback]
    statistics: Mapping[str, Statistic]
    by: Sequence[str] = ()
    only: Callable[[Column], Column] | None = None
    keep_points: bool = False
    by_values: Sequence | None = None

    @property
    def series(self) -> list[str]:
        return ["entity", *self.by]

    @property
    def counts_flips(self) -> bool:
        return CHANGE_COUNT in self.statistics.values()


def summarise_windows(
    points: DataFrame,
    facts: DataFrame,
    request: WindowRequest,
    per_point: Callable[[DataFrame], DataFrame] = lambda summaries: summaries,
) -> DataFrame:
    """Return one summary row per distinct point, window and ``by`` group that has facts.

    The result has the points' columns, ``window_no`` (the index into the windows), ``by``, and a column per statistic.

    ``per_point`` is an optional transform that groups these rows by point. It is applied while each point's rows are
    still in the same partition, which avoids a shuffle.
    """
    points, facts = validate_inputs(points, facts, request.by)
    if "known_at" in facts.columns and any(
        map(requires_full_series, request.statistics.values())
    ):
        raise ValueError(
            "flips and rank slopes cannot be restricted to the facts known at label time"
        )
    facts = facts.filter(in_span(points, facts, request.windows))
    skew_split, facts, unskewed_workload, skewed_workload = profile_entity_skew(
        points, facts
    )
    unskewed_result = per_point(
        _summarise_unskewed(
            skew_split.light(points),
            skew_split.light(facts),
            request,
            unskewed_workload,
        )
    )
    if not skew_split:
        return unskewed_result
    skewed_summaries = _summarise_skewed(
        skew_split.heavy(points), skew_split.heavy(facts), request, skewed_workload
    )
    return unskewed_result.unionByName(per_point(skewed_summaries))


def validate_inputs(
    points: DataFrame, facts: DataFrame, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Drop rows with a null ``entity`` or ``by`` column. Raises ``TypeError`` if the ``entity`` types differ.

    Timestamps are not checked here, so counting rows per entity does not have to parse them.
    """
    label_type, fact_type = (
        df.schema["entity"].dataType.simpleString() for df in (points, facts)
    )
    if label_type != fact_type:
        raise TypeError(
            f"entity is {label_type} in the labels but {fact_type} in the facts"
        )
    return points.filter(all_not_null("entity")), facts.filter(
        all_not_null("entity", *by)
    )


def in_span(points: DataFrame, facts: DataFrame, windows: Iterable[Lookback]) -> Column:
    """Build a predicate for facts from the earliest window start to the latest label. Runs one small job on the points."""
    first_day, last_day = points.agg(
        epoch_days(F.min("label_time")), epoch_days(F.max("label_time"))
    ).first()
    if first_day is None:
        return F.lit(False)
    return in_date_range(
        facts,
        date_from_epoch_days(
            first_day - max((window.most_days for window in windows), default=0)
        ),
        date_from_epoch_days(last_day),
    )


def drop_incomplete_points(points: DataFrame) -> DataFrame:
    """Drop points with a null ``entity`` or ``label_time``."""
    return block_filter_pushdown(points, "label_time").filter(all_not_null(*POINT_KEYS))


def join_windows(
    points: DataFrame, facts: DataFrame, request: WindowRequest, num_tasks: int = 1
) -> DataFrame:
    """Join each distinct point's windows to the facts they contain. Intended for unskewed entities.

    Each fact is compared with a point once, then exploded to the windows that contain it. The result stays
    partitioned by entity, so grouping it by point needs no further shuffle.
    """
    starts = F.array(*(window.start("label_time") for window in request.windows))
    bounds = {
        "starts": starts,
        "earliest_start": F.array_min(starts),
        "near": epoch_micros("label_time"),
    }
    points = (
        repartition_for_tasks(drop_incomplete_points(points), num_tasks, "entity")
        .distinct()
        .select("*", *alias_columns(bounds))
    )
    facts = block_filter_pushdown(facts, "fact_time").withColumnRenamed(
        "entity", "fact_entity"
    )

    label_time, fact_time, window_no = map(
        F.col, ("label_time", "fact_time", "window_no")
    )
    join_conditions = [
        F.col("entity") == F.col("fact_entity"),
        fact_time < label_time,
        fact_time > F.col("earliest_start"),
    ]
    is_in_window = fact_time > F.col("window_start")
    if "known_at" in facts.columns:
        join_conditions.append(F.col("known_at") < label_time)
        if "known_until" in facts.columns:
            join_conditions.append(F.coalesce("known_until", label_time) >= label_time)
    if request.only is not None:
        window_conditions = (
            (fact_time > F.get("starts", index)) & request.only(F.lit(index))
            for index in range(len(request.windows))
        )
        join_conditions.append(reduce(operator.or_, window_conditions))
        is_in_window &= request.only(window_no)
    return (
        points.join(
            facts.hint("merge"),
            join_conditions,
            "left" if request.keep_points else "inner",
        )
        .select("*", F.posexplode("starts").alias("window_no", "window_start"))
        .filter(is_in_window | (fact_time.isNull() & (window_no == 0)))
    )


def _summarise_unskewed(
    points: DataFrame, facts: DataFrame, request: WindowRequest, workload: Workload
) -> DataFrame:
    num_tasks = estimate_num_tasks(
        facts, workload.rows, workload.pairs * len(request.windows)
    )
    time_cols = [
        column
        for column in ("fact_time", "known_at", "known_until")
        if column in facts.columns
    ]
    marked_facts = (
        mark_changes(facts, request.series, num_tasks)
        if request.counts_flips
        else facts
    )
    inputs = select_statistic_inputs(
        marked_facts, [*request.series, *time_cols], request.statistics
    )
    window_facts = join_windows(
        points,
        rank_statistic_inputs(inputs, request.statistics, num_tasks),
        request,
        num_tasks,
    )
    return summarise(
        window_facts, [*points.columns, "window_no", *request.by], request.statistics
    )


def _summarise_skewed(
    points: DataFrame, facts: DataFrame, request: WindowRequest, workload: Workload
) -> DataFrame:
    """Summarise skewed entities. Points, series and cells are each used twice, but read once if both plans match.

    Filter pushdown on ``entity`` is blocked, because Spark would otherwise infer filters across only one plan's joins.
    """
    points = drop_incomplete_points(block_filter_pushdown(points, "entity")).distinct()
    rank_statistics = {
        name: statistic
        for name, statistic in request.statistics.items()
        if isinstance(statistic, PairwiseDistanceSum)
    }
    mergeable_statistics = {
        name: statistic
        for name, statistic in request.statistics.items()
        if name not in rank_statistics
    }
    if "known_at" in facts.columns:
        partial_summaries = as_known_partial_summaries(
            points,
            facts,
            request.windows,
            mergeable_statistics,
            request.series,
            workload.rows,
        )
    else:
        marked_facts = (
            mark_changes_by_day(facts, request.series)
            if request.counts_flips
            else facts
        )
        scan = WindowScan(request.windows, mergeable_statistics, request.series)
        partial_summaries = scan.pieces(
            points,
            partial(_expand_points_by_series, facts, request),
            scan.cells(points, marked_facts),
        )
    if request.only is not None:
        partial_summaries = partial_summaries.filter(request.only(F.col("window_no")))
    if request.keep_points:
        partial_summaries = partial_summaries.unionByName(
            points, allowMissingColumns=True
        )

    summaries = merge(
        repartition_fixed_width(partial_summaries, *POINT_KEYS),
        [*points.columns, "window_no", *request.by],
        mergeable_statistics,
    )
    for name, statistic in rank_statistics.items():
        distance_sums = sum_pairwise_distances(
            points.select(*POINT_KEYS).distinct(),
            facts,
            request.windows,
            statistic.reading(),
            request.by,
        )
        summaries = summaries.join(
            distance_sums.withColumnRenamed("gaps", name),
            [*POINT_KEYS, "window_no", *request.by],
            "left",
        )
    return summaries


def _expand_points_by_series(
    facts: DataFrame, request: WindowRequest, points: DataFrame
) -> DataFrame:
    if not request.by:
        return points
    if request.by_values is not None:
        return repartition_fixed_width(points, *POINT_KEYS).select(
            "*", F.explode(F.lit(list(request.by_values))).alias(*request.by)
        )
    return salted_join(
        points,
        block_filter_pushdown(facts.select(*request.series).distinct(), "entity"),
        ["entity"],
    )
