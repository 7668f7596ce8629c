"""Mix sources according to target weights, with exact word budgets.

Each source's documents are ordered pseudo-randomly by hash, and a prefix sum of their sizes gives each one an offset.
The source is repeated for as many full epochs as its budget allows, and the last epoch is truncated to fit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from keyfold.llm.prefix_sums import (
    RANDOM_ORDER_COLUMNS,
    with_random_order,
    compute_range_bucket_totals,
    with_row_ids,
    with_exclusive_prefix_sum,
)
from keyfold.llm.rows import (
    ROW,
    ROW_KEY,
    repartition_small_input,
    row_key,
    join_source_rows,
)
from keyfold.llm.text import first_words, word_count
from keyfold.llm.weights import WeightFunction
from keyfold.plans.staging import Staging


def plan_mixture(
    docs: DataFrame,
    weight_fn: WeightFunction,
    *,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many tokens to sample from each row of ``docs`` (``doc_id``, ``text``, ``source``). Runs eagerly.

    A total budget of ``share`` times the corpus size is allocated to the sources by weight. Each source is capped at
    ``max_epochs`` times its own size, and the excess is redistributed by weight to the others, up to their caps.
    ``size`` is an expression for a document's token count and defaults to its word count.

    Returns one row per input row: ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` (across
    all epochs), ``source`` and ``row_key``. Per source, ``taken`` sums to the target rounded to an integer.

    Null or empty texts have size 0 and are not sampled. Null sources and ids are treated as ordinary values. Duplicate
    rows are counted separately. The result depends on ``seed`` but not on partitioning, and is empty for empty input.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError("share must be at least 0, and max_epochs at least 1")
    if size is None:
        docs = repartition_small_input(docs.select("doc_id", "text", "source"))
        size = word_count("text")
    staging = Staging(docs.sparkSession, "mixture")
    size = greatest(size.cast("long"), lit(0))
    source_key = struct(col("source").alias("source")).alias("line")
    doc_sizes = staging.stage(
        with_row_ids(
            docs.select(row_key("text", "source"), source_key, size.alias("size"))
        )
    )
    sources = (
        doc_sizes.groupBy("line")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "line.source")
    )
    sources = _with_target_sizes(staging.stage(weight_fn(sources)), share, max_epochs)

    shuffled = with_random_order(doc_sizes, seed)
    bucket_totals = compute_range_bucket_totals(shuffled, ["line"], "size").join(
        sources, "line"
    )
    offsets = with_exclusive_prefix_sum(
        shuffled, ["line"], RANDOM_ORDER_COLUMNS, "size", "before", bucket_totals
    )
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    last_epoch_tokens = least(
        greatest(budget % epoch_size - col("before"), lit(0)), "size"
    )
    n_sampled = (
        call_function("div", budget, epoch_size) * col("size") + last_epoch_tokens
    )
    return offsets.select(
        f"{ROW_KEY}.doc_id",
        "size",
        "source_size",
        "target",
        n_sampled.alias("taken"),
        "source",
        ROW_KEY,
    )


def mix_documents(
    docs: DataFrame,
    weight_fn: WeightFunction,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` once per epoch in which `plan_mixture` samples it.

    At most one text per source is truncated, after the word that exhausts the budget. Other columns are unchanged,
    so ids can repeat.
    """
    plan = plan_mixture(docs, weight_fn, share=share, max_epochs=max_epochs, seed=seed)
    sampled = join_source_rows(
        plan.filter(col("taken") > 0).select(ROW_KEY, "size", "taken"),
        docs,
        "text",
        "source",
    )
    epochs = sampled.withColumn(
        "to_take", explode(sequence("taken", lit(1), -col("size")))
    )
    row = col(ROW)
    remaining_words = col("to_take")
    text = when(
        remaining_words < col("size"), first_words(row["text"], remaining_words)
    ).otherwise(row["text"])
    return epochs.select(row.withField("text", text).alias(ROW)).select(f"{ROW}.*")


def _with_target_sizes(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per unit weight until uncapped sources absorb the remainder."""
    cap = col("source_size") * max_epochs
    weight = col("weight")
    size_per_weight, n_capped = 0.0, None
    while True:
        is_capped = weight * size_per_weight > cap
        totals = sources.agg(
            F.sum("source_size").alias("size"),
            count_if(is_capped).alias("n_capped"),
            F.sum(when(is_capped, cap).otherwise(0)).alias("capped_size"),
            F.sum(when(~is_capped, weight)).alias("free_weight"),
        ).first()
        if totals.n_capped == n_capped or not totals.free_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * size_per_weight)
            )
        size_per_weight = max(
            size_per_weight,
            (share * totals.size - totals.capped_size) / totals.free_weight,
        )
        n_capped = totals.n_capped
