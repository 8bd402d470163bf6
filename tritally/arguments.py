"""Job argument validation, run before any Spark work starts."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LONG = -(2**63)
MAX_LONG = 2**63 - 1


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` unless every named value is an integer of at least 1."""
    for name, value in values.items():
        if isinstance(value, bool) or not isinstance(value, int) or value < 1:
            raise ValueError(f"{name} must be an integer of at least 1, not {value!r}")


@dataclass(frozen=True)
class ItemRange:
    """An inclusive range of items, ``[left, right]``. Defaults to all signed 64-bit integers."""

    left: int = MIN_LONG
    right: int = MAX_LONG

    def __post_init__(self) -> None:
        if self.left > self.right:
            raise ValueError(f"the range [{self.left}, {self.right}] is inverted")
        if self.left < MIN_LONG or self.right > MAX_LONG:
            raise ValueError(f"the range [{self.left}, {self.right}] exceeds 64 bits")

    def contains(self, column: str = "item") -> Column:
        """Return a range predicate on ``column`` that can be pushed down to file scans."""
        return F.col(column).between(self.left, self.right)


ALL_ITEMS = ItemRange()
