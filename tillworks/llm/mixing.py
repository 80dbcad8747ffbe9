"""Temperature-based sampling of sources, using only built-in DataFrame functions.

A source with token share p gets a weight proportional to p ** exponent: an exponent of 1 keeps the natural
distribution and 0 makes it uniform. The token budget is allocated by weight. Each source fills its allocation with
full epochs over its documents and a final partial epoch. Documents are hashed into blocks, and the block order is
reshuffled for every epoch.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.documents import temp_column_name
from tillworks.operators.joins import join_dimension
from tillworks.sources.scratch import materialize

# Each pass over the sources evaluates a grid of exponents equivalent to this many bisection steps.
_BISECTIONS_PER_PASS = 8
_NUM_PASSES = 3
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for the source mixture.

    ``entropy`` is the target entropy of the weights, relative to a uniform distribution. The largest exponent that
    meets it is chosen, then increased if a source would exceed ``max_epochs``, so ``entropy=1`` gives the most
    uniform mixture within that limit. ``budget`` is the mixture size as a multiple of the corpus size.
    """

    entropy: float = 0.98
    max_epochs: float = 2.0
    budget: float = 0.8
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError(
                "entropy must lie between 0 and 1, and the budget above 0 and within max_epochs"
            )


def _token_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")


def _source_key() -> Column:
    """Return a null-safe join key that treats null as a separate source."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null")
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _epoch_sort_key(
    doc_hash: Column, num_blocks: Column, epoch: Column, seed: int
) -> Column:
    """Return a document's sort key within an epoch of its source: block hash, then document hash."""
    block_hash = F.xxhash64(
        F.lit(seed), _source_key(), epoch, F.pmod(doc_hash, num_blocks)
    )
    return F.struct(block_hash.alias("turn"), doc_hash.alias("draw"))


def _solve_exponent(source_stats: DataFrame, config: MixtureConfig) -> float:
    """Find the exponent by bisection. Increasing it lowers both the entropy and the smallest source's epoch count."""
    low = 0.0
    high = 1.0
    num_steps = 2**_BISECTIONS_PER_PASS
    for _ in range(_NUM_PASSES):
        exponent = low + (high - low) * F.col("step") / num_steps
        grid = source_stats.filter("tokens > 0").withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(num_steps)))
        )
        grid = grid.select(
            "tokens",
            exponent.alias("exponent"),
            F.pow("tokens", exponent).alias("power"),
        )
        entropy = F.log(F.sum("power")) - F.sum(
            F.col("power") * F.log("power")
        ) / F.sum("power")
        epochs = (
            config.budget
            * F.sum("tokens")
            * F.max(F.col("power") / F.col("tokens"))
            / F.sum("power")
        )
        checks = grid.groupBy("exponent").agg(
            (
                entropy >= config.entropy * F.log(F.count("*")) - _ROUNDING_TOLERANCE
            ).alias("flat_enough"),
            (epochs > config.max_epochs * (1 + _ROUNDING_TOLERANCE)).alias(
                "repeats_too_often"
            ),
        )
        checks = sorted(checks.collect())
        lower_bounds = [
            row for row in checks if row.flat_enough or row.repeats_too_often
        ] or checks[:1]
        if len(lower_bounds) == len(checks):
            return high
        low, high = (
            lower_bounds[-1].exponent,
            lower_bounds[-1].exponent + (high - low) / num_steps,
        )
    return high if lower_bounds[-1].repeats_too_often else low


def _sizes(docs: DataFrame, seed: int) -> DataFrame:
    return materialize(
        docs.select(
            "source", _sampling_hash(seed).alias("draw"), _token_count().alias("tokens")
        )
    )


def _weights(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    source_stats = materialize(
        doc_sizes.groupBy("source").agg(
            F.count("*").alias("documents"), F.sum("tokens").alias("tokens")
        )
    )
    exponent = _solve_exponent(source_stats, config)
    raw_weight = F.when(F.col("tokens") > 0, F.pow("tokens", exponent)).otherwise(0.0)
    total_tokens, total_weight = (
        total or 1
        for total in source_stats.select(F.sum("tokens"), F.sum(raw_weight)).first()
    )
    budget = F.round(raw_weight / total_weight * config.budget * total_tokens).cast(
        "long"
    )
    return source_stats.select(
        "*",
        (F.col("tokens") / total_tokens).alias("share"),
        F.lit(exponent).alias("exponent"),
        (raw_weight / total_weight).alias("weight"),
        F.least(budget, F.floor(F.col("tokens") * config.max_epochs)).alias("budget"),
    )


def source_weights(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return ``documents``, ``tokens``, ``share``, ``exponent``, ``weight`` and token ``budget`` per ``source``."""
    return _weights(_sizes(docs, config.seed), config)


def _find_budget_cutoff(token_counts: DataFrame, order_col: str) -> DataFrame:
    """Return each source's first ``order_col`` value to exceed the budget ``left``, and the budget left before it."""
    totals = token_counts.groupBy("key", "left", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("key").orderBy(order_col)
    ) - F.col("tokens")
    return (
        totals.withColumn("left", F.col("left") - prior_tokens)
        .filter("left >= 0 AND left < tokens")
        .drop("tokens")
    )


def _build_epoch_schedule(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's block count, number of full epochs, and cutoff for the final partial epoch.

    A source with n documents has sqrt(n) blocks. The cutoff is located first across blocks and then within one
    block, so no window partition holds more than about sqrt(n) rows.
    """
    plans = (
        _weights(doc_sizes, config)
        .filter("budget > 0")
        .select(
            _source_key().alias("key"),
            F.ceil(F.sqrt("documents")).alias("blocks"),
            F.expr("budget div tokens").alias("whole_epochs"),
            (F.col("budget") % F.col("tokens")).alias("left"),
            (F.col("budget") / F.col("tokens")).alias("epochs"),
        )
    )
    sort_key = _epoch_sort_key(
        F.col("draw"), F.col("blocks"), F.col("whole_epochs"), config.seed
    )
    keyed_docs = join_dimension(
        doc_sizes.withColumn("key", _source_key()), plans, "key"
    ).withColumn("turn", sort_key["turn"])
    cutoff_blocks = materialize(
        _find_budget_cutoff(keyed_docs, "turn").withColumnRenamed("turn", "last_turn")
    )
    cutoff_block_docs = join_dimension(
        keyed_docs.drop("left"), cutoff_blocks, "key"
    ).filter("turn = last_turn")
    cutoffs = (
        _find_budget_cutoff(cutoff_block_docs, "draw")
        .drop("left")
        .join(cutoff_blocks.drop("left"), "key")
    )
    cutoff_key = F.struct(F.col("last_turn").alias("turn"), "draw").alias("stop")
    plan = F.struct("blocks", "whole_epochs", "epochs", cutoff_key).alias("plan")
    return materialize(plans.join(cutoffs, "key").select("key", plan))


def mix_sources(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Downsample or upsample ``docs`` so that each ``source`` fills its budget from ``source_weights``.

    Tokens are split on ASCII whitespace. A source never exceeds its budget and falls short by less than one
    document. Adds ``n_tokens``, each copy's zero-based ``epoch``, and its ``position``, roughly from 0 to 1. Sorting
    by position keeps blocks together and interleaves sources evenly. The result depends only on the rows and the
    seed. Texts are not shuffled as long as the schedule (one row per source) is small enough to broadcast.

    Null is treated as a separate source. Null or empty texts have zero tokens and are sampled by sort key as usual,
    but a source with no tokens is dropped. Rows with the same id and text are kept or dropped together.
    """
    key_col = temp_column_name()
    plan_col = temp_column_name()
    schedule = _build_epoch_schedule(_sizes(docs, config.seed), config).toDF(
        key_col, plan_col
    )
    docs_with_plan = join_dimension(
        docs.withColumn(key_col, _source_key()), schedule, key_col
    ).withColumn(key_col, _sampling_hash(config.seed))

    def sort_key(epoch: Column) -> Column:
        return _epoch_sort_key(
            F.col(key_col), F.col(plan_col)["blocks"], epoch, config.seed
        )

    whole_epochs = F.col(plan_col)["whole_epochs"]
    num_copies = whole_epochs + (sort_key(whole_epochs) < F.col(plan_col)["stop"]).cast(
        "long"
    )
    sampled = docs_with_plan.filter(num_copies > 0).withColumn(
        "n_tokens", _token_count()
    )
    replicated = sampled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0).cast("long"), num_copies - 1))
    )
    progress = F.col("epoch") + sort_key(F.col("epoch"))["turn"] / 2.0**64 + 0.5
    return replicated.withColumn("position", progress / F.col(plan_col)["epochs"]).drop(
        key_col, plan_col
    )
