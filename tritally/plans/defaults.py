"""Default parameters shared by the built-in queries."""

from tritally.arguments import ItemRange
from tritally.functions.hashing import affine_colorings
from tritally.operators.sketches import SketchSpec

COLORS = 4
RUNS = 5
COLORINGS = affine_colorings(COLORS, RUNS)
COLORING = COLORINGS[0]
COLOR_COUNTS = (2, 4, 8, 16)

DEPTH = 5
WIDTH = 512
COUNT_SKETCH = SketchSpec.count_sketch(DEPTH, WIDTH)
COUNT_MIN = SketchSpec.count_min(DEPTH, WIDTH)

ITEM_RANGE = ItemRange(2, 2_000_000_000)
TOP_K = 13
