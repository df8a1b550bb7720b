"""Named table steps applied in order with ``df.transform``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

Step = Callable[[DataFrame], DataFrame]


class StepRegistry:
    """Table steps registered by name, so a job can be described as a list of names."""

    def __init__(self) -> None:
        self._steps: dict[str, Step] = {}

    def register(self, name: str) -> Callable[[Step], Step]:
        def add(fn: Step) -> Step:
            self._steps[name] = fn
            return fn

        return add

    def get(self, name: str) -> Step:
        if name not in self._steps:
            raise KeyError(f"no step named {name!r}")
        return self._steps[name]

    def names(self) -> list[str]:
        return sorted(self._steps)


def apply_steps(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Fold the steps over ``df``; the result is still one lazy plan."""
    for step in steps:
        df = df.transform(step)
    return df


def apply_named(df: DataFrame, registry: StepRegistry, names: Sequence[str]) -> DataFrame:
    return apply_steps(df, [registry.get(n) for n in names])
