"""Feature plans, which define the columns of a feature matrix."""

import logging
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from enum import StrEnum
from itertools import count

from backglance.functions.aggregates import BUILT_IN, Aggregate, Catalog, Formula
from backglance.plans.lookback import Lookback, as_lookback

log = logging.getLogger(__name__)

MAX_WINDOW_LENGTH = 9999


class PlanError(ValueError):
    """Raised when the settings do not describe a valid feature matrix."""


class Kind(StrEnum):
    CONTINUOUS = "continuous"
    CATEGORICAL = "categorical"


@dataclass(frozen=True)
class Feature:
    """A fact log attribute and its kind. Values equal to ``tombstone`` are treated as null."""

    attribute: str
    kind: Kind = Kind.CONTINUOUS
    tombstone: str | None = None


@dataclass(frozen=True)
class FeatureColumn:
    name: str
    feature: Feature
    aggregate: Aggregate
    window: Lookback

    def __post_init__(self):
        if self.formula and any(
            self.window.most_days > stat.most_days for stat in self.formula.statistics
        ):
            raise PlanError(f"the window of {self.name} is too long for its aggregate")

    @property
    def formula(self) -> Formula | None:
        """The aggregate's formula for this feature kind, or None if the aggregate does not apply."""
        return (
            self.aggregate.continuous
            if self.feature.kind == Kind.CONTINUOUS
            else self.aggregate.categorical
        )


@dataclass(frozen=True)
class FeaturePlan:
    """Feature columns in output order. Plans combine with ``+``; any plan is computed in one pass over the facts."""

    columns: tuple[FeatureColumn, ...] = ()

    def __post_init__(self):
        duplicates = [
            name for name, occurrences in Counter(self.names).items() if occurrences > 1
        ]
        if duplicates:
            raise PlanError(
                f"different features share a column name: {', '.join(duplicates)}"
            )

    @classmethod
    def grid(
        cls,
        features: str | Iterable[Feature],
        aggregates: str | Iterable[str],
        windows: Iterable[Lookback | int | str],
        force_categorical: str | Iterable[str] = (),
        catalog: Catalog = BUILT_IN,
    ) -> "FeaturePlan":
        """Build a plan with one ``<attribute>_<aggregate>_<window>`` column per combination.

        Lists may be comma-separated strings: ``grid("spend:double,plan:string", "count,last", [1, 6])``. Columns are
        ordered by window (reverse input order), then feature (reverse input order), then aggregate (input order).
        Unknown aggregates are ignored with a warning.
        """
        forced = set(split_list(force_categorical))
        declared = (
            parse_features(features) if isinstance(features, str) else list(features)
        )
        resolved_features = [
            replace(f, kind=Kind.CATEGORICAL) if f.attribute in forced else f
            for f in declared
        ]
        lookbacks = list(dict.fromkeys(map(as_lookback, windows)))
        resolved_aggs = _resolve_aggregates(aggregates, catalog)
        for label, items in (
            ("feature", resolved_features),
            ("window", lookbacks),
            ("known aggregate", resolved_aggs),
        ):
            if not items:
                raise PlanError(f"no {label} is given")
        return cls(
            tuple(
                FeatureColumn(
                    f"{feature.attribute}_{aggregate.name}_{window.suffix}",
                    feature,
                    aggregate,
                    window,
                )
                for window in reversed(lookbacks)
                for feature in reversed(resolved_features)
                for aggregate in resolved_aggs
            )
        )

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def attributes(self) -> list[str]:
        return list(dict.fromkeys(column.feature.attribute for column in self.columns))

    @property
    def windows(self) -> list[Lookback]:
        return list(dict.fromkeys(column.window for column in self.columns))

    def __iter__(self) -> Iterator[FeatureColumn]:
        return iter(self.columns)

    def __add__(self, other: "FeaturePlan") -> "FeaturePlan":
        return FeaturePlan(tuple(dict.fromkeys(self.columns + other.columns)))

    def without(self, names: Iterable[str]) -> "FeaturePlan":
        excluded = set(names)
        return FeaturePlan(
            tuple(column for column in self if column.name not in excluded)
        )

    def storable(self) -> "FeaturePlan":
        """Return the plan with case-insensitive column name collisions resolved.

        Spark column names are case-insensitive, so a name that collides with an earlier one gets ``~2``, ``~3``, etc.
        """
        reserved = set(map(_fold_case, self.names))
        seen = set()
        columns = []
        for column in self:
            if _fold_case(column.name) in seen:
                candidates = (f"{column.name}~{suffix}" for suffix in count(2))
                column = replace(
                    column,
                    name=next(
                        name
                        for name in candidates
                        if _fold_case(name) not in reserved | seen
                    ),
                )
            seen.add(_fold_case(column.name))
            columns.append(column)
        return FeaturePlan(tuple(columns))

    def to_records(self) -> list[dict]:
        """Serialize the plan for saving with a model, so that scoring uses the same features as training."""
        return [
            {
                "name": c.name,
                **asdict(c.feature),
                "aggregate": c.aggregate.name,
                "window": c.window.suffix,
            }
            for c in self
        ]

    @classmethod
    def from_records(
        cls, records: Iterable[dict], catalog: Catalog = BUILT_IN
    ) -> "FeaturePlan":
        return cls(
            tuple(
                FeatureColumn(
                    record["name"],
                    Feature(
                        record["attribute"], Kind(record["kind"]), record["tombstone"]
                    ),
                    catalog[record["aggregate"]],
                    as_lookback(record["window"]),
                )
                for record in records
            )
        )


def split_list(items: str | Iterable[str]) -> list[str]:
    """Split a comma-separated list, trimming spaces and dropping empty items."""
    parts = items.split(",") if isinstance(items, str) else items
    return [item for part in parts if (item := part.strip(" "))]


def parse_window_length(text: str) -> int:
    match = re.fullmatch(r"\+?0*([1-9][0-9]{0,3})", text)
    if not match:
        raise PlanError(f"window {text!r} is no integer from 1 to {MAX_WINDOW_LENGTH}")
    return int(match[1])


def parse_features(text: str) -> list[Feature]:
    """Parse ``attribute:type,...``. Type ``string`` (case-insensitive) is categorical; all others are continuous.

    A duplicate attribute keeps its first position and its last type.
    """
    features = {}
    for item in split_list(text):
        attribute, dtype, *_ = f"{item}:".split(":")
        if not attribute or not dtype:
            raise PlanError(f"feature {item!r} is not written attribute:type")
        features[attribute] = Feature(
            attribute,
            Kind.CATEGORICAL if dtype.lower() == "string" else Kind.CONTINUOUS,
        )
    return list(features.values())


def _fold_case(name: str) -> str:
    return name.upper().lower()


def _resolve_aggregates(
    names: str | Iterable[str], catalog: Catalog
) -> list[Aggregate]:
    requested = dict.fromkeys(split_list(names))
    for name in requested:
        if name not in catalog:
            log.warning(
                "ignoring unknown aggregate %r; known are %s", name, ", ".join(catalog)
            )
    return [catalog[name] for name in requested if name in catalog]
