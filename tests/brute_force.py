"""Pure-Python reference implementations of the window aggregates using exact fractions, and edge-case test data."""

import calendar
import math
import random
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple


class Fact(NamedTuple):
    entity: str
    attribute: str
    value: str | None
    value_num: float | None
    fact_time: datetime
    landed_at: datetime


FACT_SCHEMA = "entity string, attribute string, value string, value_num double, fact_time timestamp_ntz, landed_at timestamp_ntz"
POINT_SCHEMA = "entity string, label_time timestamp_ntz"


def window_start(end: datetime, window: int | str) -> datetime:
    if isinstance(window, str):
        return end - timedelta(days=int(window[:-1]))
    year, month = divmod(end.year * 12 + end.month - 1 - window, 12)
    return end.replace(
        year=year,
        month=month + 1,
        day=min(end.day, calendar.monthrange(year, month + 1)[1]),
    )


def get_facts_in_window(
    facts: list[Fact], entity: str, attribute: str, end: datetime, window: int | str
) -> list[Fact]:
    start = window_start(end, window)
    return [
        f
        for f in facts
        if (f.entity, f.attribute) == (entity, attribute) and start < f.fact_time < end
    ]


def line(xs: list, ys: list, weights: list | None = None) -> tuple[float, float] | None:
    """Return the weighted least squares slope and intercept, or None if ``xs`` has fewer than two distinct values."""
    if len(set(xs)) < 2:
        return None
    rows = [tuple(map(Fraction, row)) for row in zip(xs, ys, weights or [1] * len(xs))]
    total_weight = sum(w for _, _, w in rows)
    mean_x = sum(w * x for x, _, w in rows) / total_weight
    mean_y = sum(w * y for _, y, w in rows) / total_weight
    slope = sum(w * (x - mean_x) * y for x, y, w in rows) / sum(
        w * (x - mean_x) ** 2 for x, _, w in rows
    )
    return float(slope), float(mean_y - slope * mean_x)


def geometric_mean(values: list[float]) -> float:
    product = math.prod(map(Fraction, values))
    if len(values) == 1 or product == 0:
        return float(product)
    if product < 0:
        return math.nan
    return math.exp(
        (math.log(product.numerator) - math.log(product.denominator)) / len(values)
    )


def aggregate(name: str, facts: list[Fact], categorical: bool = False):
    texts = [
        value
        for _, value in sorted(
            (f.fact_time, f.value) for f in facts if f.value is not None
        )
    ]
    text_aggs = {
        "count": len(texts),
        "distinct": len(set(texts)),
        "num_flips": sum(a != b for a, b in pairwise(texts)),
    }
    if name in text_aggs:
        return text_aggs[name]
    if categorical:
        return {
            "first": texts[0] if texts else None,
            "last": texts[-1] if texts else None,
        }.get(name, "NULL")
    series = sorted(
        (f.fact_time, f.value_num) for f in facts if f.value_num is not None
    )
    numbers = [number for _, number in series]
    n = len(series)
    if name == "numbers":
        return n
    if not numbers:
        return None
    mean = sum(map(Fraction, numbers)) / n
    m2, m3 = (sum((Fraction(x) - mean) ** power for x in numbers) for power in (2, 3))
    elapsed_days = [
        Fraction((ts - series[0][0]) // timedelta(microseconds=1), 86_400_000_000)
        for ts, _ in series
    ]
    return {
        "min": lambda: min(numbers),
        "max": lambda: max(numbers),
        "sum": lambda: float(mean * n),
        "mean": lambda: float(mean),
        "stddev": lambda: math.sqrt(m2 / (n - 1)) if n > 1 else None,
        "skew": lambda: math.sqrt(n) * float(m3) / float(m2) ** 1.5 if m2 else None,
        "first": lambda: numbers[0],
        "last": lambda: numbers[-1],
        "gradient": lambda: (line(elapsed_days, numbers) or [None])[0],
        "slope": lambda: (line(sorted(numbers), range(n)) or [None])[0],
        "geomean": lambda: geometric_mean(numbers),
        "p50": lambda: sorted(numbers)[math.ceil(0.5 * n) - 1],
        "p90": lambda: sorted(numbers)[math.ceil(Fraction(9, 10) * n) - 1],
    }[name]()


def generate_edge_case_data(
    seed: int = 1,
) -> tuple[list[tuple[str, datetime]], list[Fact]]:
    """Generate label points and facts clustered around month ends, a leap day and the daylight saving time gap.

    Facts include duplicates, timestamp ties, timestamps exactly on window boundaries, and null, non-numeric, zero
    and negative values.
    """
    rng = random.Random(seed)
    dates = [
        (1, 28),
        (1, 29),
        (1, 30),
        (1, 31),
        (2, 1),
        (2, 10),
        (2, 28),
        (2, 29),
        (3, 1),
        (3, 9),
        (3, 10),
        (3, 28),
    ]
    dates += [(3, 29), (3, 30), (3, 31), (4, 1), (4, 10), (4, 30), (5, 1), (5, 31)]
    offsets = [timedelta(seconds=second) for second in (0, 1, 9000, 43_200, 86_399)]
    timestamps = [
        datetime(2024, month, day) + offset
        for month, day in dates
        for offset in offsets
    ]
    delays = [
        timedelta(hours=hours)
        for hours in (-5, 0, 0, 12, 24, 24 * 9, 24 * 29 - 3, 24 * 30, 24 * 31, 24 * 80)
    ]
    amounts = [
        None,
        "n/a",
        "0",
        "-3.5",
        "7",
        "7",
        "007",
        *(str(rng.randint(1, 9999) / 100) for _ in range(40)),
    ]
    facts = []
    for entity, num_facts in (("busy", 260), ("quiet", 25), ("unlabelled", 5)):
        for _ in range(num_facts):
            attribute = rng.choice(["amount", "amount", "state", "other"])
            fact_time = rng.choice(timestamps)
            value = rng.choice(
                [None, "a", "a", "b", "B", "é", "NA"]
                if attribute == "state"
                else amounts
            )
            value_num = (
                float(value)
                if attribute != "state" and value not in (None, "n/a")
                else None
            )
            fact = Fact(
                entity,
                attribute,
                value,
                value_num,
                fact_time,
                fact_time + rng.choice(delays),
            )
            facts += [fact] * rng.choice([1, 1, 2])
    points = [(entity, ts) for entity in ("busy", "quiet") for ts in timestamps] + [
        ("unknown", timestamps[0])
    ]
    return points, facts
