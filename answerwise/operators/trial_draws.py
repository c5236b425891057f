"""Parameter draws that learn from the scores of earlier trials."""

from __future__ import annotations

import math
import random
from dataclasses import dataclass


@dataclass(frozen=True)
class Span:
    """A parameter's range, drawn uniformly or, with ``log``, uniformly in its logarithm."""
    low: float
    high: float
    log: bool = False

    def value(self, share: float) -> float:
        if self.log:
            return math.exp(math.log(self.low) + share * (math.log(self.high) - math.log(self.low)))
        return self.low + share * (self.high - self.low)

    def share(self, value: float) -> float:
        if self.log:
            return (math.log(value) - math.log(self.low)) / (math.log(self.high) - math.log(self.low))
        return (value - self.low) / (self.high - self.low)


@dataclass(frozen=True)
class ParzenDraws:
    """Draws where good trials are dense and bad ones are not (a tree-structured Parzen estimator).

    ``history`` holds (params, score) of earlier trials.  The best ``good`` share of them and the rest each give a
    density for every parameter: a bump around each trial, as wide as the gap to its neighbours, and a flat part.
    Of ``candidates`` values drawn from the good density, the one with the highest ratio of both is taken.
    Without scored trials, draws are uniform.
    """
    space: dict[str, Span]
    good: float = 0.2
    candidates: int = 24

    def __call__(self, history: list[tuple[dict, float | None]], rng: random.Random) -> dict[str, float]:
        scored = [params for params, score in sorted((t for t in history if t[1] is not None), key=lambda t: -t[1])]
        if not scored:
            return {name: span.value(rng.random()) for name, span in self.space.items()}
        cut = math.ceil(self.good * len(scored))
        drawn = {}
        for name, span in self.space.items():
            good, rest = (_bumps([span.share(params[name]) for params in part]) for part in (scored[:cut], scored[cut:]))
            shares = [_draw(good, rng) for _ in range(self.candidates)]
            drawn[name] = span.value(max(shares, key=lambda x: _density(good, x) / _density(rest, x)))
        return drawn


def _bumps(shares: list[float]) -> list[tuple[float, float]]:
    """Centre and width of the bump around each value between 0 and 1."""
    ends = [0.0, *sorted(shares), 1.0]
    least = 1.0 / min(100, len(shares) + 2)
    return [(x, max(x - before, after - x, least)) for before, x, after in zip(ends, ends[1:], ends[2:])]


def _draw(bumps: list[tuple[float, float]], rng: random.Random) -> float:
    at = rng.randrange(len(bumps) + 1)
    return rng.random() if at == len(bumps) else min(1.0, max(0.0, rng.gauss(*bumps[at])))


def _density(bumps: list[tuple[float, float]], x: float) -> float:
    heights = (math.exp(-0.5 * ((x - centre) / width) ** 2) / (width * math.sqrt(2 * math.pi)) for centre, width in bumps)
    return (1.0 + sum(heights)) / (len(bumps) + 1)
