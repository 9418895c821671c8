"""Mix sources according to target weights, with exact word budgets.

Each source gets a word budget and is repeated for as many full epochs as fit. To fill the
remainder, its documents are sorted by hash and cut off where their running word count reaches the
budget, usually mid-document. The sort and running totals are range-partitioned, so a large source
is spread over many tasks, and they shuffle only a few numbers per document rather than the text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.documents import WHITESPACE_PATTERN, WORD_CHAR_PATTERN, word_count
from ebbwatch.operators.lookup import lookup_join
from ebbwatch.operators.ordering import Ordering
from ebbwatch.sources.scratch import materialize


@dataclass(frozen=True)
class MixSettings:
    """Settings for the composition and size of the mix.

    Attributes:
        weights: A mapping from source name to weight (unlisted sources get 0), or a sequence of
            weights cycled over the sources in code point order, with the null source last.
        scale: The word count of the mix, as a multiple of the corpus word count.
        max_epochs: The maximum number of passes over a source. Any shortfall is redistributed to
            the other sources by weight; if all are exhausted, the mix is smaller.
        seed: The seed that determines the document sampling order.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.scale < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs weights and a scale of 0 or more, and an epoch"
            )

    def weight(self, source: Column, rank: Column) -> Column:
        """Return the weight of `source`, given its 1-based `rank` among all sources."""
        if isinstance(self.weights, Mapping):
            cases = (
                F.when(source.eqNullSafe(name), float(w))
                for name, w in self.weights.items()
            )
            return F.coalesce(*cases, F.lit(0.0))
        weight_array = F.lit([float(weight) for weight in self.weights])
        return F.get(weight_array, ((rank - 1) % len(self.weights)).cast("int"))


def plan_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute how many words to sample from each row of `docs`.

    Null is treated as its own source. Null or blank texts have size 0 and contribute nothing.
    Duplicate rows and rows with null ids count as separate documents. Other columns are ignored,
    and empty input produces empty output. The result does not depend on the partitioning.

    Returns:
        `doc_id`, `size`, `source_size`, the source's `target`, `taken` and `source`. Per source,
        `taken` sums to the target, rounded to a whole word.
    """
    sampled_words = F.col("epochs") * F.col("size") + F.col("extra")
    return _allocate_words(docs, settings).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def mix_sources(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Build the mix described by `plan_mix`, with the same columns as `docs`.

    A row appears once for each time it is sampled. At most one row per source is truncated, after
    the word that exhausts the budget. Rows without words are dropped.
    """
    cutoffs = materialize(_find_source_cutoffs(_allocate_words(docs, settings)))
    keyed_docs = docs.filter(F.col("text").rlike(WORD_CHAR_PATTERN)).select(
        _source_key(), _sampling_hash(settings), F.struct("*").alias("doc")
    )
    n_copies = F.col("epochs") + F.when(
        F.col("draw") < F.col("last_draw"), 1
    ).otherwise(0)
    full_docs = lookup_join(keyed_docs, cutoffs, "origin", spread_by="draw").select(
        _repeat("doc", n_copies)
    )

    # Rows at the cutoff hash have the same id and text, so any one of them can represent the rest.
    cutoff_docs = keyed_docs.join(
        cutoffs.withColumnRenamed("last_draw", "draw"), ["origin", "draw"]
    )
    text = F.col("doc.text")
    size = F.col("size")
    n_words = F.col("words")
    truncated_text = F.when(n_words >= size, text).otherwise(
        _truncate_words(text, n_words)
    )
    tail_docs = (
        cutoff_docs.dropDuplicates(["origin"])
        .select(
            "doc",
            "size",
            F.explode(F.sequence("extra", F.lit(1), -size)).alias("words"),
        )
        .select(F.col("doc").withField("text", truncated_text).alias("doc"))
    )
    return full_docs.union(tail_docs).select("doc.*")


def _allocate_words(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each row with its source's full `epochs` and the `extra` words it adds beyond them."""
    row_id = F.monotonically_increasing_id().alias("row")
    size = word_count(F.col("text")).alias("size")
    doc_sizes = materialize(
        docs.select(
            "doc_id", "source", _source_key(), _sampling_hash(settings), row_id, size
        )
    )
    with_budgets = lookup_join(
        doc_sizes,
        materialize(_compute_source_budgets(doc_sizes, settings)),
        "origin",
        spread_by="row",
    )
    running_totals = Ordering("draw", "row", groups=["origin"]).running_totals(
        with_budgets, "size"
    )
    remaining_budget = F.col("remainder") - (F.col("running_size") - F.col("size"))
    return running_totals.withColumn(
        "extra", F.greatest(F.lit(0), F.least(remaining_budget, "size"))
    )


def _compute_source_budgets(doc_sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's target and split it into full `epochs` and a `remainder` of words."""
    sources = doc_sizes.groupBy("origin", "source").agg(
        F.sum("size").alias("source_size")
    )
    weight = settings.weight(F.col("source"), F.col("rank"))
    weighted_sources = (
        Ordering("origin").ranked(sources, "rank").withColumn("weight", weight)
    )
    size = F.col("source_size")
    words_per_weight = _words_per_weight(weighted_sources, settings)
    target = F.least(
        F.col("weight") * words_per_weight, size * float(settings.max_epochs)
    )
    budget = F.round(target).cast("long")
    divisor = F.greatest(size, F.lit(1))
    return weighted_sources.select(
        "origin",
        "source_size",
        target.alias("target"),
        F.call_function("div", budget, divisor).alias("epochs"),
        (budget % divisor).alias("remainder"),
    )


def _words_per_weight(sources: DataFrame, settings: MixSettings) -> float:
    """Find the water-filling level at which min(level * weight, capacity) sums to the mix size.

    Sources are exhausted in order of size / weight. Assuming that exactly the preceding sources are
    exhausted gives a lower bound on the level for each source, and one of these bounds is exact.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    target_words = sources.agg(F.sum(size)).scalar() * settings.scale
    running_totals = Ordering(size / weight, "origin").running_totals(
        sources.filter(weight > 0), "source_size", "weight"
    )
    allocated_words = (F.col("running_source_size") - size) * settings.max_epochs
    remaining_weight = F.col("total_weight") - F.col("running_weight") + weight
    levels = running_totals.select(
        ((target_words - allocated_words) / remaining_weight).alias("level")
    )
    return levels.agg(F.max("level")).first()[0] or 0.0


def _find_source_cutoffs(allocations: DataFrame) -> DataFrame:
    """Return each source's `epochs`, and the `last_draw`, `size` and `extra` words at its cutoff."""
    sampling_hash = F.when(F.col("extra") > 0, F.col("draw")).alias("draw")
    return (
        allocations.groupBy("origin", "epochs", sampling_hash)
        .agg(F.max("size").alias("size"), F.sum("extra").alias("extra"))
        .groupBy("origin", "epochs")
        .agg(
            F.max("draw").alias("last_draw"),
            F.max_by("size", "draw").alias("size"),
            F.max_by("extra", "draw").alias("extra"),
        )
    )


def _source_key() -> Column:
    """Build a non-null join key from `source` that sorts the null source last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("origin")


def _sampling_hash(settings: MixSettings) -> Column:
    return F.xxhash64(F.lit(settings.seed), "doc_id", "text").alias("draw")


def _repeat(col_name: str, n_copies: Column) -> Column:
    return F.explode(F.array_repeat(col_name, n_copies.cast("int"))).alias(col_name)


def _truncate_words(text: Column, n_words: Column) -> Column:
    word_segments = F.split(text, f"(?<={WORD_CHAR_PATTERN})(?={WHITESPACE_PATTERN})")
    return F.array_join(F.slice(word_segments, 1, n_words.cast("int")), "")
