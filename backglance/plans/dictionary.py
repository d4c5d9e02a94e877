"""Parse the feature dictionary, whose ``namespace:name|key=value|...`` lines declare attributes and features.

A *base* entry describes an attribute (``type``, ``encoding``, ``tombstone``). A *derived* entry declares a feature
through ``source``, ``window`` and ``expression``. A *coded* entry declares one through its name alone, such as
``profile:channel_count_4m``.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from backglance.functions.aggregates import BUILT_IN
from backglance.plans.features import (
    Feature,
    FeatureColumn,
    FeaturePlan,
    Kind,
    PlanError,
    parse_window_length,
)
from backglance.plans.lookback import Months

# Map derived entries' expressions and coded entries' name tokens to built-in aggregate names.
EXPRESSIONS = {
    "count": "count",
    "num_flips": "num_flips",
    "mean": "mean",
    "min": "min",
    "max": "max",
    "std_dev": "stddev",
    "gradient": "gradient",
}
NAME_CODES = {"count": "count", "numflips": "num_flips"}


@dataclass(frozen=True)
class Entry:
    full_name: str
    fields: Mapping[str, str]

    @property
    def name(self) -> str:
        return self.full_name.partition(":")[2]

    @property
    def is_derived(self) -> bool:
        return "source" in self.fields

    @property
    def is_base(self) -> bool:
        return not self.is_derived and self.fields.get("type") in tuple(Kind)

    @property
    def is_coded(self) -> bool:
        return not self.is_derived and "type" not in self.fields


@dataclass(frozen=True)
class Declarations:
    """The feature plan parsed from a dictionary, and an error message for each invalid entry."""

    plan: FeaturePlan
    unusable: Mapping[str, str]


class Dictionary:
    """A feature dictionary parsed in line order. Malformed lines are skipped, and duplicate names keep the last entry."""

    def __init__(self, lines: Iterable[str | None]):
        self.entries: dict[str, Entry] = {}
        for line in lines:
            full_name, *parts = (line or "").split("|")
            if ":" in full_name:
                fields = dict(part.split("=", 1) for part in parts if "=" in part)
                self.entries.pop(full_name, None)
                self.entries[full_name] = Entry(
                    full_name, {key: value for key, value in fields.items() if value}
                )

    @property
    def attributes(self) -> dict[str, Entry]:
        """Map each declared attribute name to its last base entry."""
        return {entry.name: entry for entry in self.entries.values() if entry.is_base}

    def feature(self, attribute: str, kind: Kind) -> Feature:
        """Build a feature for the attribute that excludes its declared tombstone value, if any."""
        entry = self.attributes.get(attribute)
        return Feature(
            attribute, kind, entry.fields.get("tombstone") if entry else None
        )

    def derived_features(self) -> Declarations:
        return _build_declarations(
            (entry for entry in self.entries.values() if entry.is_derived),
            self._derived_column,
        )

    def coded_features(self) -> Declarations:
        return _build_declarations(
            (entry for entry in self.entries.values() if entry.is_coded),
            _parse_coded_column,
        )

    def all_features(self) -> Declarations:
        derived = self.derived_features()
        coded = self.coded_features()
        return Declarations(
            derived.plan + coded.plan, {**derived.unusable, **coded.unusable}
        )

    def _derived_column(self, entry: Entry) -> FeatureColumn:
        source = self.entries.get(entry.fields["source"])
        if source is None or not source.is_base:
            raise PlanError(f"source {entry.fields['source']!r} is no base entry")
        window_match = re.fullmatch(r"([0-9]+) months", entry.fields.get("window", ""))
        if not window_match:
            raise PlanError("the window is not written 'M months'")
        expression = entry.fields.get("expression")
        if expression not in EXPRESSIONS:
            raise PlanError(f"unknown expression {expression!r}")
        feature = Feature(
            source.name, Kind(source.fields["type"]), source.fields.get("tombstone")
        )
        aggregate = BUILT_IN[EXPRESSIONS[expression]]
        column = FeatureColumn(
            entry.full_name,
            feature,
            aggregate,
            Months(parse_window_length(window_match[1])),
        )
        if column.formula is None:
            raise PlanError(f"expression {expression!r} needs a continuous source")
        return column


def _parse_coded_column(entry: Entry) -> FeatureColumn:
    name_match = re.fullmatch(rf"(.+)_({'|'.join(NAME_CODES)})_([0-9]+)m", entry.name)
    if not name_match:
        raise PlanError(
            "the name reads neither ATTRIBUTE_count_Mm nor ATTRIBUTE_numflips_Mm"
        )
    attribute, aggregate_code, months = name_match.groups()
    feature = Feature(attribute, Kind.CATEGORICAL)
    return FeatureColumn(
        entry.full_name,
        feature,
        BUILT_IN[NAME_CODES[aggregate_code]],
        Months(parse_window_length(months)),
    )


def _build_declarations(
    entries: Iterable[Entry], parse_column: Callable[[Entry], FeatureColumn]
) -> Declarations:
    columns, errors = [], {}
    for entry in entries:
        try:
            columns.append(parse_column(entry))
        except PlanError as error:
            errors[entry.full_name] = str(error)
    return Declarations(FeaturePlan(tuple(columns)), errors)
