"""Discover the standard report plans and parse their parameters."""

from __future__ import annotations

import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from adtally.plans import (
    downloads,
    estimates,
    maintenance,
    models,
    pacing,
    performance,
    prepared,
    quality,
    selections,
    snapshots,
)

Plan = Callable[..., DataFrame]

_PLAN_MODULES = (
    snapshots,
    selections,
    prepared,
    downloads,
    maintenance,
    quality,
    performance,
    pacing,
    estimates,
    models,
)


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


def parse_parameters(plan: Plan, raw_params: Mapping[str, str]) -> dict[str, object]:
    """Parse string parameters using their type hints. Lists accept a JSON array or one value."""
    param_names = list(inspect.signature(plan).parameters)[2:]
    if not raw_params.keys() <= set(param_names):
        raise ValueError(
            f"{plan.__name__} takes these parameters: {', '.join(param_names) or 'none'}"
        )
    type_hints = get_type_hints(plan)
    return {
        name: _parse_value(text, type_hints[name]) for name, text in raw_params.items()
    }


def _parse_value(text: str, type_hint: type) -> object:
    if get_origin(type_hint) is UnionType:
        return _parse_value(text, get_args(type_hint)[0])
    if get_origin(type_hint) is Sequence:
        elements = json.loads(text) if text.startswith("[") else [text]
        return list(map(get_args(type_hint)[0], elements))
    return type_hint(text)
