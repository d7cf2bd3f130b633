"""Validate a job's parameters against its signature, so that a mistake fails fast instead of hours into a run."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from dataclasses import is_dataclass
from datetime import date
from decimal import Decimal
from fractions import Fraction
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints


class ParameterError(ValueError):
    """A report or parameter is unknown, or a value has the wrong type."""


def _finite_decimal(text: str) -> Decimal:
    if not (value := Decimal(text)).is_finite():
        raise ValueError(text)
    return value


# Conversions for types that JSON lacks: target type -> (accepted input types, parser).
_TYPE_CONVERTERS = {
    date: ((str,), date.fromisoformat),
    Decimal: ((str, int, float), _finite_decimal),
    Fraction: ((str, int, float, Decimal), Fraction),
    float: ((int,), float),
}


def bind_parameters(job: Callable, overrides: Mapping[str, Any]) -> dict[str, Any]:
    """Return all optional parameters of `job`: `overrides` coerced to their declared types, and defaults for the rest.

    Values may come from JSON, with dates and exact numbers as strings and tuples as lists.
    """
    if not isinstance(overrides, Mapping):
        raise ParameterError(
            f"the parameters of {job.__name__} must be given by name, not as {overrides!r}"
        )
    declared = inspect.signature(job).parameters.values()
    bound = {
        parameter.name: parameter.default
        for parameter in declared
        if parameter.default is not parameter.empty
    }
    type_hints = get_type_hints(job)
    for name, value in overrides.items():
        if name not in bound:
            raise ParameterError(
                f"{job.__name__} has no parameter {name!r}; it has: {', '.join(bound) or 'none'}"
            )
        try:
            bound[name] = _coerce_value(value, type_hints[name])
        except (TypeError, ValueError, ArithmeticError) as error:
            type_name = inspect.formatannotation(type_hints[name])
            raise ParameterError(
                f"{name} of {job.__name__} must be {type_name}, not {value!r}"
            ) from error
    return bound


def _coerce_value(value: Any, expected_type: Any) -> Any:
    if isinstance(expected_type, UnionType):
        return (
            None if value is None else _coerce_value(value, get_args(expected_type)[0])
        )
    if get_origin(expected_type) is tuple and isinstance(value, list | tuple) and value:
        item_types = get_args(expected_type)
        item_types = (
            item_types[:1] * len(value) if item_types[-1] is Ellipsis else item_types
        )
        return tuple(
            _coerce_value(item, item_type)
            for item, item_type in zip(value, item_types, strict=True)
        )
    if type(value) is expected_type:
        return value
    if is_dataclass(expected_type) and isinstance(value, Mapping):
        return expected_type(**bind_parameters(expected_type, value))
    accepted_types, parse = _TYPE_CONVERTERS.get(expected_type, ((), None))
    if type(value) in accepted_types:
        return parse(str(value))
    raise TypeError(value)
