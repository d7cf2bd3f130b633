"""Tests for validating JSON parameters against job signatures."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from tallydock.jobs import JOBS
from tallydock.plans.parameters import ParameterError, bind_parameters
from tallydock.streaming.runner import StreamOptions


@pytest.mark.parametrize(
    ("job", "name", "given", "bound"),
    [
        ("revenue_change", "start", "1997-02-01", date(1997, 2, 1)),
        ("revenue_change", "discount", 0.07, Decimal("0.07")),
        ("important_stock", "fraction", "1/3", Fraction(1, 3)),
        ("important_stock", "fraction", None, None),
        ("shipping_modes", "modes", ["AIR"], ("AIR",)),
        ("stream_large_orders", "pace", {"max_bytes": 5}, StreamOptions(max_bytes=5)),
    ],
)
def test_converts_values_to_declared_types(job, name, given, bound):
    assert bind_parameters(JOBS[job], {name: given})[name] == bound


@pytest.mark.parametrize(
    ("job", "given"),
    [
        ("pricing_summary", {"day": 1}),
        ("pricing_summary", {"days": "90"}),
        ("pricing_summary", {"days": True}),
        ("pricing_summary", {"days": None}),
        ("pricing_summary", [90]),
        ("revenue_change", {"start": "1997-02-30"}),
        ("revenue_change", {"discount": "NaN"}),
        ("volume_shipping", {"nations": ["A"]}),
        ("shipping_modes", {"modes": []}),
        ("important_stock", {"fraction": "1/0"}),
    ],
)
def test_rejects_unknown_names_and_invalid_values(job, given):
    with pytest.raises(ParameterError):
        bind_parameters(JOBS[job], given)
