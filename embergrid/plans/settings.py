"""Run configuration and output paths."""

from dataclasses import dataclass

from embergrid.functions.geo import NATIONAL_BOX, Box
from embergrid.operators.grid import CELL_SIZE, NUM_REGIONS


@dataclass(frozen=True)
class Settings:
    """Hotspot filters and grid parameters for a run.

    `box` filters by bounding box (None disables the filter), `source` selects one sensor product, and
    `day_range` keeps the most recent N calendar days of the remaining rows.
    """

    cell_size: float = CELL_SIZE
    regions: int = NUM_REGIONS
    box: Box | None = NATIONAL_BOX
    source: str | None = None
    day_range: int | None = None


class Outputs:
    """Output paths by name. Each defaults to `<root>/<name>` unless overridden by a keyword argument."""

    def __init__(self, root: str, **overrides: str | None):
        self._root = root.rstrip("/")
        self._elsewhere = overrides

    def __getitem__(self, name: str) -> str:
        return self._elsewhere.get(name) or f"{self._root}/{name}"
