"""Parameters shared by the index builders, matchers and jobs.

Everything is keyword-only so that bounds can never be passed in the wrong
order (x-min, x-max, y-min, y-max versus x-min, y-min, x-max, y-max).
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Bounds:
    """Closed rectangle in degrees: x is longitude, y is latitude."""

    min_x: float
    min_y: float
    max_x: float
    max_y: float

    def __post_init__(self) -> None:
        if not (self.max_x > self.min_x and self.max_y > self.min_y):
            raise ValueError(f"empty bounds: {self}")

    @property
    def width(self) -> float:
        return self.max_x - self.min_x

    @property
    def height(self) -> float:
        return self.max_y - self.min_y


# Study area of the matching service (Beijing and surroundings), in degrees.
STUDY_AREA = Bounds(min_x=115.47, min_y=39.45, max_x=117.18, max_y=40.60)

MAX_DEPTH = 30


@dataclass(frozen=True)
class MatchConfig:
    """Index and matching parameters.

    bounds    area the index covers; points outside it get no home cell
    ext       extension added to every cell on all four sides (degrees)
    capacity  a tree cell splits while it holds more sample points than this
    depth     deepest quadtree level
    """

    bounds: Bounds = STUDY_AREA
    ext: float = 0.01
    capacity: int = 500
    depth: int = 12

    def __post_init__(self) -> None:
        if self.ext < 0:
            raise ValueError(f"ext must be >= 0, got {self.ext}")
        if self.capacity < 1:
            raise ValueError(f"capacity must be >= 1, got {self.capacity}")
        if not 0 <= self.depth <= MAX_DEPTH:
            raise ValueError(f"depth must be in 0..{MAX_DEPTH}, got {self.depth}")

    def with_(self, **changes) -> "MatchConfig":
        return replace(self, **changes)


DEFAULT = MatchConfig()
