"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only Spark expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    least,
    lit,
    log1p,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from returnlens.functions.draws import DEFAULT_SEED, RowRandom
from returnlens.llm.expressions import null_safe_key, text_or_empty, word_count
from returnlens.llm.tables import checkpoint, lookup_join, scratch, unique_column_name
from returnlens.operators.ordering import rank_rows, running_totals

# Capped just below 1 so that documents that are almost certain to be sampled can still be ranked.
_MAX_INCLUSION = 1 - 1e-9


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` over the sources in code-point order, nulls last."""
    ranked = rank_rows(
        docs.select("source").distinct(), [], [asc_nulls_last("source")], "place"
    )
    weight = lit([float(value) for value in cycle])[
        ((col("place") - 1) % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = 3,
    size_weight: Callable[[Column], Column] = log1p,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and the number of ``copies`` to include.

    The budget, ``fraction`` of all words, is allocated by ``weights`` (one row per ``source``). Targets are capped
    at ``max_copies`` times the source size, and the excess is redistributed by weight. Each document first gets
    one copy per full pass over its source that fits the target. For the remainder, documents get an inclusion
    probability proportional to ``size_weight(size)`` and are ranked by random odds divided by inclusion odds.
    The sample size is fixed in words: the sample is the prefix of that ranking that comes closest to the target.

    Random values are hashed from id and size, so reruns are deterministic and tied or duplicate rows are sampled
    together. Null or empty text has size 0 and no copies. Null is treated as its own source, and a source without
    a positive weight has target 0. All input rows are returned.
    """
    key = unique_column_name(docs, "source")
    plan_col = unique_column_name(docs, "plan")
    sized_docs = docs.withColumns(
        {key: null_safe_key("source"), "size": word_count(text_or_empty())}
    )
    size, plan = col("size"), col(plan_col)

    inclusion_prob = least(
        plan.inclusion_factor * size_weight(size), lit(_MAX_INCLUSION)
    )
    rand = RowRandom(seed, "doc_id", "size").uniform("mix")
    rank = when(
        (size > 0) & (inclusion_prob > 0),
        try_divide(rand / (1 - rand), inclusion_prob / (1 - inclusion_prob)),
    )

    with scratch(docs.sparkSession, "mix") as store:
        sizes = store(sized_docs.select("doc_id", key, "size"))
        sources = sizes.groupBy(key).agg(
            F.sum(size).alias("source_size"),
            F.sum(size * size_weight(size)).alias("mass"),
        )
        weighted = store(
            sources.join(
                weights.select(null_safe_key("source").alias(key), "weight"),
                key,
                "left",
            )
        )
        plans = store(
            _allocate_targets(weighted, key, fraction, max_copies).select(
                key, _sampling_plan().alias(plan_col)
            )
        )

        doc_plans = lookup_join(sizes, plans, key, spread_by="doc_id")
        cutoffs = _rank_cutoffs(
            doc_plans.select(
                key, plan.rest.alias("rest"), rank.alias("rank"), size
            ).dropna(),
            key,
        )
        final_plans = plans.join(cutoffs, key, "left").select(
            key, plan.withField("cutoff", col("cutoff")).alias(plan_col)
        )
        final_plans = checkpoint(final_plans, "mix-plan")

    copies = (
        when(size == 0, 0)
        .when(rank <= plan.cutoff, plan.whole + 1)
        .otherwise(plan.whole)
    )
    return (
        lookup_join(sized_docs, final_plans, key, spread_by="doc_id", how="left")
        .withColumns(
            {
                "source_size": plan.source_size,
                "target": plan.target,
                "copies": copies.cast("int"),
            }
        )
        .drop(key, plan_col)
    )


def explode_copies(docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    return docs.withColumn(
        "copy", explode(when(col("copies") > 0, sequence(lit(0), col("copies") - 1)))
    )


def _allocate_targets(
    sources: DataFrame, key: str, fraction: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    Sources saturate in order of limit per unit weight. Assuming the first k are saturated gives the others
    a candidate level in words per unit weight, and the true level is the maximum over all k.
    """
    with_limits = sources.withColumn("limit", col("source_size") * max_copies)
    eligible = with_limits.where(col("weight") > 0).withColumn(
        "full_at", col("limit") / col("weight")
    )
    cumulative = running_totals(eligible, [], ["full_at", key], ["limit", "weight"])
    remaining_words = sources.agg(F.sum("source_size")).scalar() * fraction - (
        col("limit_so_far") - col("limit")
    )
    remaining_weight = col("weight_total") - col("weight_so_far") + col("weight")
    level = (
        cumulative.select((remaining_words / remaining_weight).alias("level"))
        .agg(F.max("level"))
        .scalar()
    )
    target = when(
        col("weight") > 0, least(col("limit"), col("weight") * level)
    ).otherwise(0.0)
    return with_limits.withColumn("target", target)


def _sampling_plan() -> Column:
    """Build a source's plan: full copies, words left to sample, and the factor that yields them in expectation."""
    full_copies = zeroifnull(floor(try_divide("target", "source_size")))
    remainder = col("target") - full_copies * col("source_size")
    factor = zeroifnull(try_divide(remainder, "mass"))
    return struct(
        "source_size",
        "target",
        full_copies.alias("whole"),
        remainder.alias("rest"),
        factor.alias("inclusion_factor"),
    )


def _rank_cutoffs(ranked: DataFrame, key: str) -> DataFrame:
    """Return the highest sampled rank per source. Running totals are range-partitioned to split skewed sources."""
    size_by_rank = ranked.groupBy(key, "rest", "rank").agg(F.sum("size").alias("size"))
    cumulative = running_totals(size_by_rank, [key], ["rank"], ["size"])
    sampled = cumulative.where(col("size_so_far") - col("size") / 2 <= col("rest"))
    return sampled.groupBy(key).agg(F.max("rank").alias("cutoff"))
