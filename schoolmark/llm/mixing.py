"""Mix sources to target weights by hash thresholds, made of built-in functions only.

A source whose target is 2.4 times its size is taken twice in full, and once more for the documents whose hash
lies below a threshold. The threshold comes from a histogram of sizes over hash buckets: only the bucket in which
the running total crosses the target is looked at again, in finer buckets, until it holds a single hash.
Documents are never sorted or grouped, so a dominant source costs no more than any other.

A document's hash does not depend on the budget. The mix for a smaller budget is therefore contained in that for
a larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolmark.llm.columns import text_or_empty, word_count
from schoolmark.llm.frames import broadcast_if_small, unique_column_name
from schoolmark.operators.ordered import with_row_numbers, with_running_totals
from schoolmark.session import cut_lineage

HASH_BITS = 60

Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Weigh sources by name. Those not named get `default`."""

    def weigh(sources: DataFrame) -> DataFrame:
        named = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*named, F.lit(float(default))))

    return weigh


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Give the weights in turn, again and again, to the sources in code point order, null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        numbered = with_row_numbers(
            sources, [], [F.col("source").asc_nulls_last()], "number"
        )
        weight = F.lit([float(weight) for weight in cycle])[
            (F.col("number") - 1) % len(cycle)
        ]
        return numbered.withColumn("weight", weight).drop("number")

    return weigh


@dataclass(frozen=True)
class MixConfig:
    """How to mix.

    `weights` adds a `weight` to a table of `source` and `source_size`. Sources share the budget by weight, but
    none is taken more than `max_repeats` times over; what it cannot fill is shared among the others, and stays
    unfilled if all are exhausted. `size` measures a text. `bucket_bits` sets the width of the histograms and has
    no effect on the result.
    """

    weights: Weights
    max_repeats: int = 3
    size: Callable[[Column], Column] = word_count
    seed: int = 0
    bucket_bits: int = 12


def mix_sources(
    docs: DataFrame, recipe: MixConfig, budgets: Sequence[float] = (1.0,)
) -> DataFrame:
    """Decide how often each document is taken, for budgets given as multiples of the corpus's size.

    Returns a row per row of `docs` and budget: `doc_id`, `source`, `size`, `budget`, `source_size`, the source's
    `target` and the document's `copies`. A source misses its target by at most half a document.

    Null is a source of its own. Null and empty texts have size 0, and sources without size or weight are not
    taken. Rows that agree in id and text, null ids included, have one hash and count as one document. An empty
    corpus gives no rows. Other columns are ignored.
    """
    sizes = _measure_documents(docs, recipe)
    rows = sizes.join(_build_sampling_plan(sizes, recipe, budgets), "key")
    copies = _copies(F.col("draw"), F.col("epochs"), F.col("threshold"))
    return rows.select(
        "doc_id",
        "key.source",
        "size",
        "budget",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def build_mixed_corpus(
    docs: DataFrame, recipe: MixConfig, budget: float = 1.0
) -> DataFrame:
    """The rows of `docs`, each as often as `mix_sources` decides, numbered from 1 in the added column `epoch`."""
    key = unique_column_name(docs, "_key")
    rule = unique_column_name(docs, "_rule")
    plan = _build_sampling_plan(_measure_documents(docs, recipe), recipe, [budget])
    rules = plan.select(
        F.col("key").alias(key), F.struct("epochs", "threshold").alias(rule)
    )
    copies = _copies(
        _sampling_hash(recipe), F.col(rule)["epochs"], F.col(rule)["threshold"]
    )
    epochs = F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))
    return (
        docs.withColumn(key, _source_key())
        .join(rules, key)
        .withColumn("epoch", epochs)
        .drop(key, rule)
    )


def _source_key() -> Column:
    """The source in a struct, in which null equals null."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _sampling_hash(recipe: MixConfig) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(recipe.seed), "doc_id", text_or_empty()), 64 - HASH_BITS
    )


def _copies(draw: Column, epochs: Column, threshold: Column) -> Column:
    return epochs + (draw < threshold).cast("long")


def _measure_documents(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    size = recipe.size(text_or_empty()).cast("long")
    return cut_lineage(
        docs.select("doc_id", _source_key(), size, _sampling_hash(recipe)).toDF(
            "doc_id", "key", "size", "draw"
        )
    )


def _build_sampling_plan(
    sizes: DataFrame, recipe: MixConfig, budgets: Sequence[float]
) -> DataFrame:
    """A row per source and budget, with its `target`, full `epochs` and the hash `threshold` for one more."""
    if not budgets or min(budgets) < 0:
        raise ValueError("Give at least one budget, and none below 0")
    sources = cut_lineage(sizes.groupBy("key").agg(F.sum("size").alias("source_size")))
    targets = _allocate_budgets(
        recipe.weights(sources.select("*", "key.source")),
        recipe.max_repeats,
        sorted(set(budgets)),
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = cut_lineage(targets.withColumn("epochs", epochs))

    wanted = F.col("target") - F.col("epochs") * F.col("source_size")
    thresholds = _find_hash_thresholds(
        sizes,
        targets.select("key", "budget", wanted.alias("wanted")),
        recipe.bucket_bits,
    )
    return broadcast_if_small(
        cut_lineage(
            targets.join(thresholds, ["key", "budget"], "left").fillna({"threshold": 0})
        )
    )


def _allocate_budgets(
    sources: DataFrame, max_repeats: int, budgets: Sequence[float]
) -> DataFrame:
    """Share each budget by weight, with no source beyond its capacity.

    Sources fill up in the order of capacity per weight. Supposing that all before a given one are full gives a
    lower bound on the size per unit of weight that the others get, and the highest such bound is the true one.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = cut_lineage(
        sources.withColumns(
            {"weight": weight, "capacity": F.col("source_size") * max_repeats}
        )
    )
    corpus_size, capacity = sources.agg(
        F.sum("source_size"), F.sum(F.when(weight > 0, F.col("capacity")))
    ).first()

    last_to_fill = [(F.col("capacity") / F.col("weight")).desc(), "source"]
    amounts = {"open_weight": F.col("weight"), "open_capacity": F.col("capacity")}
    running = with_running_totals(sources.where(weight > 0), [], last_to_fill, amounts)
    filled = F.lit(capacity) - F.col("open_capacity")
    bounds = [
        (float(budget) * (corpus_size or 0) - filled) / F.col("open_weight")
        for budget in budgets
    ]
    levels = running.agg(*map(F.max, bounds)).first()

    shares = [
        F.struct(
            F.lit(float(budget)).alias("budget"),
            F.least(weight * (level or 0.0), "capacity").alias("target"),
        )
        for budget, level in zip(budgets, levels, strict=True)
    ]
    return sources.select("key", "source_size", F.inline(F.array(*shares)))


def _find_hash_thresholds(
    sizes: DataFrame, searches: DataFrame, bucket_bits: int
) -> DataFrame:
    """For each search (`key`, `budget`, `wanted`), the hash below which the sizes add up nearest to `wanted`."""
    searches = searches.where(F.col("wanted") > 0).withColumn("bucket", F.lit(0))
    rows, shift, found = (
        sizes.select("key", "size", "draw").where(F.col("size") > 0),
        HASH_BITS,
        [],
    )
    earlier = (
        Window.partitionBy("key", "budget")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    while True:
        search = [name for name in ("key", "budget") if name in rows.columns]
        rows = rows.withColumn("bucket", F.shiftright("draw", shift))
        rows = rows.join(broadcast_if_small(searches), [*search, "bucket"])
        if found:
            rows = cut_lineage(rows)
        shift = max(shift - bucket_bits, 0)
        boundaries = cut_lineage(
            rows.groupBy(
                "key", "budget", "wanted", F.shiftright("draw", shift).alias("bucket")
            )
            .agg(
                F.sum("size").alias("size"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
            .withColumn(
                "wanted",
                F.col("wanted") - F.coalesce(F.sum("size").over(earlier), F.lit(0)),
            )
            .where((F.col("wanted") > 0) & (F.col("wanted") <= F.col("size")))
        )
        single = F.col("lowest") == F.col("highest")
        threshold = F.col("lowest") + (2 * F.col("wanted") >= F.col("size")).cast(
            "long"
        )
        found.append(
            boundaries.where(single).select(
                "key", "budget", threshold.alias("threshold")
            )
        )
        rows, searches = rows.drop("wanted"), boundaries.where(~single).select(
            "key", "budget", "wanted", "bucket"
        )
        if searches.isEmpty():
            return reduce(DataFrame.union, found)
