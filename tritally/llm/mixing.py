"""Mixing sources to target weights by Pareto order sampling, with built-in operations only.

A source that must give 2.3 times its words gives every document twice for certain. The other 0.3
are a sample of fixed size: each document has an inclusion probability ``p`` and a uniform draw
``u``, documents are ranked by ``(u / (1 - u)) / (p / (1 - p))``, and they are taken from the lowest
rank on. The size is fixed in words, so a source misses its target by at most half a document.

See Rosén, "On sampling with probability proportional to size", 1997.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.arguments import require_positive
from tritally.functions.numeric import total
from tritally.llm.sampling import uniform
from tritally.llm.tasks import sanitized_text
from tritally.operators.joins import skew_safe_join
from tritally.operators.ordering import RowOrder, add_row_positions
from tritally.storage.scratch import ScratchTable, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The logarithm of a rank has a density of at most 1/4, so a shard holds at most 1/4096 of a source.
_SHARDS_PER_LOG_UNIT = 1024
_SOURCE_KEY = ["is_unnamed", "name"]


@dataclass(frozen=True)
class MixConfig:
    """What a mix is to contain.

    ``weights`` maps sources to their weights, with 0 for those left out. Or it is a sequence that
    is dealt out to the sources in code point order, null last, again and again. The mix holds
    ``budget`` times the words of the corpus. No source gives more than ``max_copies`` times its
    words; what it cannot give is shared by weight among the others.

    The inclusion probabilities of a source are proportional to ``size ** size_exponent``. The
    default spreads the sample over many documents rather than a few long ones; 0 treats all alike.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 3
    size_exponent: float = -0.25
    seed: int = 0

    def __post_init__(self) -> None:
        require_positive(max_copies=self.max_copies)
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget) < 0:
            raise ValueError(
                "weights must be given, and neither they nor the budget be negative"
            )


def _source_and_size_columns() -> list[Column]:
    """What the mix needs of a document. Its source is a key that joins even where it is null."""
    source = F.col("source").cast("string")
    return [
        F.col("doc_id"),
        source.isNull().alias("is_unnamed"),
        F.coalesce(source, F.lit("")).alias("name"),
        F.regexp_count(sanitized_text(), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("size"),
    ]


def _sampling_weight(recipe: MixConfig) -> Column:
    return F.when(F.col("size") > 0, F.pow("size", recipe.size_exponent))


def _log_pareto_rank(recipe: MixConfig) -> Column:
    """The logarithm of the Pareto rank. It is null for a document that cannot be drawn."""

    def log_odds(probability: Column) -> Column:
        return F.log(probability) - F.log1p(-probability)

    inclusion = F.col("inclusion_scale") * _sampling_weight(recipe)
    random_odds = log_odds(uniform("doc_id", "size", seed=recipe.seed))
    # Log-odds of doubles stay within 40, so the shift puts certain documents before all others.
    return random_odds - F.when(inclusion >= 1, 200.0).otherwise(log_odds(inclusion))


def _with_weights(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    if isinstance(recipe.weights, Mapping):
        named = {
            name: float(weight)
            for name, weight in recipe.weights.items()
            if name is not None
        }
        listed = F.map_from_arrays(
            F.lit(list(named)).cast("array<string>"), F.lit(list(named.values()))
        )
        weight = F.when(F.col("is_unnamed"), float(recipe.weights.get(None, 0)))
        weight = weight.otherwise(F.try_element_at(listed, F.col("name")))
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    cycle = F.lit([float(weight) for weight in recipe.weights])
    weight = cycle[F.col("position") % len(recipe.weights)]
    return (
        add_row_positions(sources, (), _SOURCE_KEY)
        .withColumn("weight", weight)
        .drop("position")
    )


def _compute_targets(sizes: DataFrame, recipe: MixConfig) -> ScratchTable:
    """Per source: its ``target``, its ``whole_copies`` and the ``remainder`` left to sample."""
    totals = sizes.groupBy(*_SOURCE_KEY).agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * _sampling_weight(recipe)).alias("appeal"),
    )
    sources = materialize(
        _with_weights(totals, recipe),
        words=total("source_size"),
        weight=F.sum("weight"),
    )
    # Raise the words per unit of weight until the budget is spent. Sources fill up in the order of
    # room per weight. Supposing that just those before some source are full never overstates the
    # level, and it is right for one source, so the level is the largest of these guesses.
    room = F.col("source_size") * recipe.max_copies
    fills_at = room / F.col("weight")
    filling = RowOrder(
        [fills_at, *_SOURCE_KEY], F.floor(F.log1p(fills_at) * _SHARDS_PER_LOG_UNIT)
    )
    guess = F.try_divide(
        recipe.budget * sources.stats["words"] - F.col("full_words"),
        F.greatest(F.lit(sources.stats["weight"]) - F.col("full_weight"), "weight"),
    )
    weighted = sources.rows.where(F.col("weight") > 0)
    guesses = filling.sum_before(weighted, full_words=room, full_weight="weight")
    level = guesses.agg(F.max(guess)).first()[0] or 0.0

    target = F.least(room.cast("double"), level * F.col("weight"))
    whole_copies = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    remainder = target - whole_copies * F.col("source_size")
    # A sum of doubles varies in its last digits with the order of rows. Narrowing drops those.
    scale = F.try_divide(remainder, F.col("appeal").cast("float"))
    return materialize(
        sources.rows.select(
            *_SOURCE_KEY,
            "source_size",
            target.alias("target"),
            whole_copies.alias("whole_copies"),
            remainder.alias("remainder"),
            scale.alias("inclusion_scale"),
        )
    )


def _join_sources(rows: DataFrame, sources: ScratchTable) -> DataFrame:
    return skew_safe_join(rows, sources.rows, _SOURCE_KEY, table_rows=sources.n_rows)


def _build_sampling_plan(sizes: DataFrame, recipe: MixConfig) -> ScratchTable:
    """The targets, each with the ``last_rank`` that its sample takes."""
    targets = _compute_targets(sizes, recipe)
    ranks = materialize(
        _join_sources(sizes, targets)
        .withColumn("rank", _log_pareto_rank(recipe))
        .where(F.col("rank").isNotNull())
        .groupBy(*_SOURCE_KEY, "remainder", "rank")
        .agg(F.sum("size").alias("words"))
    )
    by_rank = RowOrder(
        ["rank"], F.floor(F.col("rank") * _SHARDS_PER_LOG_UNIT), _SOURCE_KEY
    )
    last_ranks = (
        by_rank.sum_before(ranks.rows, before="words")
        .where(F.col("before") + F.col("words") / 2 <= F.col("remainder"))
        .groupBy(*_SOURCE_KEY)
        .agg(F.max("rank").alias("last_rank"))
    )
    plan = materialize(targets.rows.join(last_ranks, _SOURCE_KEY, "left"))
    ranks.discard()
    return plan


def _copy_count(recipe: MixConfig) -> Column:
    is_drawn = F.coalesce(_log_pareto_rank(recipe) <= F.col("last_rank"), F.lit(False))
    return (F.col("whole_copies") + is_drawn.cast("long")).cast("int")


def allocate_copies(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per row of ``docs``: ``doc_id, source, size, source_size, target`` and its ``copies``.

    A size counts the runs between ASCII white space. A null or empty text has size 0 and gets only
    its source's whole copies. A null source is a source. Rows of a source that agree in id, null or
    not, and in size all count, but are drawn together as if they were one long document. Other
    columns are ignored. The same rows and recipe always give the same result.
    """
    sizes = materialize(docs.select(*_source_and_size_columns())).rows
    return _join_sources(sizes, _build_sampling_plan(sizes, recipe)).select(
        "doc_id",
        F.when(~F.col("is_unnamed"), F.col("name")).alias("source"),
        "size",
        "source_size",
        "target",
        _copy_count(recipe).alias("copies"),
    )


def mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Each row of ``docs``, with all its columns, as often as :func:`allocate` says.

    Documents are joined only to the table of sources, so they move only if that is very large.
    """
    sizes = materialize(docs.select(*_source_and_size_columns()))
    plan = _build_sampling_plan(sizes.rows, recipe)
    sizes.discard()
    return (
        _join_sources(
            docs.select(F.struct("*").alias("row"), *_source_and_size_columns()), plan
        )
        .select("row", F.explode(F.array_repeat(F.lit(0), _copy_count(recipe))))
        .select("row.*")
    )
