"""Save and load compact summaries that can be queried in place of the raw items."""

from pyspark.sql import DataFrame, SparkSession

from tritally.operators.frequencies import count_frequencies, top_items
from tritally.operators.ranges import summarize_ports
from tritally.operators.sketches import CELL_SCHEMA, Sketch, SketchSpec, merge_sketches
from tritally.storage.store import Store, save_table


def save_sketch(sketch: Sketch, path: str) -> None:
    """Save the sketch cells to the ``sketch`` table, along with the width and hash parameters."""
    if sketch.width_column:
        raise ValueError("sketches of several widths cannot be stored under one spec")
    settings = {"sketch": sketch.spec.to_json(), "by": sketch.by}
    save_table(sketch.cells, path, "sketch", settings)


def load_sketch(spark: SparkSession, path: str) -> Sketch:
    """Load a sketch written by :func:`save_sketch` or by a streaming sketch job."""
    store = Store(spark, path)
    settings = store.settings or {}
    if "sketch" not in settings:
        raise FileNotFoundError(f"no sketch is stored at {path}")
    spec = SketchSpec.from_json(settings["sketch"])
    return Sketch(
        spec, store.read("sketch", CELL_SCHEMA), tuple(settings.get("by", ()))
    )


def merge_stored_sketches(spark: SparkSession, *paths: str) -> Sketch:
    """Merge the stored sketches into one. Raises an error if their parameters differ."""
    return merge_sketches(*(load_sketch(spark, path).pooled() for path in paths))


def learn_heavy_items(items: DataFrame, n_items: int, path: str) -> DataFrame:
    """Store the ``n_items`` most frequent items as the table ``learned``, and return it."""
    return save_table(top_items(count_frequencies(items), n_items), path, "learned")


def save_port_summaries(items: DataFrame, path: str) -> DataFrame:
    """Save one quantile summary per port to the ``summaries`` table and return it."""
    return save_table(summarize_ports(items), path, "summaries")
