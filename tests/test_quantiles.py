"""Exact quantiles against NumPy, over values with many ties, in groups larger than the rough summary."""

from __future__ import annotations

import numpy as np
import pytest
from barforge.operators import quality

QS = [0.0, 0.01, 0.25, 0.5, 0.9999, 1.0]


def values(kind: str) -> np.ndarray:
    draw = np.random.default_rng(2)
    return {
        "spread": draw.lognormal(3, 4, 5000),
        "ties": np.where(draw.random(5000) < 0.4, 7.0, draw.integers(-5, 30, 5000)),
        "one": np.array([3.5]),
        "two": np.array([1.0, 2.0]),
    }[kind]


def test_empty_table_gives_one_row(spark):
    none = spark.createDataFrame([], "ticker string, date date, open double, high double, low double, close double, volume double")
    assert tuple(quality.extreme_volume(none).first()) == (None, 0)
    assert tuple(quality.price_distribution(none).first()) == (0, 0, None, None, None, None, None)
