"""Fact extraction from typed wide tables and event logs."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
)

from backglance.functions.columns import (
    as_column,
    is_finite,
    explode_structs,
    named_struct,
)
from backglance.functions.parsing import parse_text
from backglance.plans.features import Feature, Kind

log = logging.getLogger(__name__)


class WideTable:
    """A table with ``entity`` and ``time`` columns plus one column per attribute.

    Boolean and string columns are categorical features; integer and floating-point columns are continuous features.
    Columns of other types are skipped, logged and listed in ``unsupported``.
    """

    def __init__(self, df: DataFrame, entity: str, time: str):
        self.rows = df
        self.entity = entity
        self.time = time
        self.features: dict[str, Feature] = {}
        self.unsupported: dict[str, str] = {}
        for field in df.drop(entity, time).schema:
            if isinstance(field.dataType, BooleanType | StringType):
                self.features[field.name] = Feature(field.name, Kind.CATEGORICAL)
            elif isinstance(field.dataType, IntegralType | FloatType | DoubleType):
                self.features[field.name] = Feature(field.name, Kind.CONTINUOUS)
            else:
                self.unsupported[field.name] = field.dataType.simpleString()
        for name, type_name in self.unsupported.items():
            log.warning(
                "column %s is left out: no feature can have type %s", name, type_name
            )

    def melt(self, columns: Iterable[str] | None = None) -> DataFrame:
        """Unpivot to long format: ``entity``, ``attribute``, ``kind``, ``value_num``, ``value_text``, ``fact_time``.

        Null, empty, NaN and infinite values are dropped, as are rows with a missing entity or time.
        """
        structs = [
            _build_fact_struct(self.features[name])
            for name in (self.features if columns is None else columns)
        ]
        if not structs:
            raise ValueError("the table has no column that can be a feature")
        entity = as_column(self.entity)
        time = as_column(self.time)
        return (
            self.rows.filter((entity.cast("string") != "") & time.isNotNull())
            .select(
                entity.alias("entity"),
                explode_structs(structs),
                time.cast("timestamp_ntz").alias("fact_time"),
            )
            .dropna(how="all", subset=["value_num", "value_text"])
        )

    def facts(self, columns: Iterable[str] | None = None) -> DataFrame:
        """Unpivot to the fact schema expected by the window operators."""
        value = F.coalesce("value_text", F.col("value_num").cast("string")).alias(
            "value"
        )
        return self.melt(columns).select(
            "entity", "attribute", value, "value_num", "fact_time"
        )


def extract_numeric_facts(
    events_df: DataFrame, entity: str, attribute: str, value: str, time: str
) -> DataFrame:
    """Extract facts from a typed event log with one numeric value per row. NaN and infinite values become null."""
    finite_value = _finite_or_null(as_column(value))
    return events_df.select(
        as_column(entity).alias("entity"),
        as_column(attribute).alias("attribute"),
        finite_value.cast("string").alias("value"),
        finite_value.alias("value_num"),
        as_column(time).cast("timestamp_ntz").alias("fact_time"),
    )


def _finite_or_null(column: Column) -> Column:
    value = column.cast("double")
    return F.when(is_finite(value), value)


def _build_fact_struct(feature: Feature) -> Column:
    column = as_column(feature.attribute)
    is_continuous = feature.kind == Kind.CONTINUOUS
    return named_struct(
        attribute=F.lit(feature.attribute),
        kind=F.lit(feature.kind.value),
        value_num=(
            _finite_or_null(column) if is_continuous else F.lit(None).cast("double")
        ),
        value_text=(
            F.lit(None).cast("string")
            if is_continuous
            else parse_text(column.cast("string"))
        ),
    )
