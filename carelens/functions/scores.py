"""Assessment scores: totals and valid ranges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.sources.schemas import WSAS_PARTS


def wsas_total(stage: str) -> Column:
    """Work and Social Adjustment total of one stage (``First`` or ``Last``).

    The plain sum of the five parts, so it is null when any part is null.
    """
    parts = [F.col(f"WASAS_{part}_{stage}Score") for part in WSAS_PARTS]
    return reduce(lambda a, b: a + b, parts).cast("int")


# Valid ranges of the checked assessment scores; ADSM is not checked.
SCORE_RANGES = {"PHQ9": (0, 27), "GAD": (0, 21), **{f"WASAS_{p}": (0, 8) for p in WSAS_PARTS}}


def range_checked_columns() -> dict[str, tuple[int, int]]:
    """Every first and last score column with a valid range, in table order."""
    out = {}
    for stage in ("First", "Last"):
        for measure, bounds in SCORE_RANGES.items():
            name = f"{measure}_{stage}Score"
            out[name] = bounds
    return out
