"""Mix sources to target weights in fixed-length blocks, using only DataFrame functions.

Each source's documents are concatenated and split into blocks. Every output shard samples a block count
per source. A source's draws are numbered across shards, mapped to block indices by a pseudorandom
permutation, and joined to the blocks by index. Sizes can be measured in any kind of token.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adreport.folders import materialize
from adreport.llm.frames import (
    broadcast_if_small,
    clean_text,
    let,
    deduplicate_by_id,
    with_shuffled_offsets,
    split_words,
)
from adreport.operators.keys import join_on
from adreport.session import configure_session

Weights = Callable[[Column, Column], Column]
"""Maps a source's name and zero-based index (code point order, nulls last) to its weight."""

_SHUFFLE_ROUNDS = 24
_DRAWS_PER_ROW = 10_000


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    def get_weight(source: Column, source_index: Column) -> Column:
        matches = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*matches, F.lit(float(default)))

    return get_weight


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    return lambda source, source_index: F.lit([float(weight) for weight in cycle])[
        source_index % len(cycle)
    ]


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``scale`` times the corpus size, with at most ``max_passes`` passes per source."""

    weights: Weights
    scale: float = 1.0
    max_passes: int = 2
    block_tokens: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.scale < 0
            or min(self.max_passes, self.block_tokens, self.shard_blocks) < 1
        ):
            raise ValueError(
                "the scale must not be negative, and passes, blocks and shards not empty"
            )


def permute_index(index: Column, count: Column, *key: Column) -> Column:
    """Map ``index`` through a keyed permutation of [0, ``count``) without materializing the permutation.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which works for any count.
    """

    def apply_round(current: Column, round_number: Column) -> Column:
        def maybe_swap(partner: Column) -> Column:
            return F.when(
                F.xxhash64(*key, round_number, F.greatest(current, partner)) < 0,
                partner,
            ).otherwise(current)

        return let(
            F.pmod(F.pmod(F.xxhash64(*key, round_number), count) - current, count),
            maybe_swap,
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), apply_round
    )


def _compute_targets(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's target token count. The unpartitioned windows see only one row per source.

    Uses water-filling: after redistributing the excess, each source is at its cap or at a common level
    per unit of weight. Sources reach their caps in order of cap-to-weight ratio, so each prefix of that
    order gives a candidate level, and the highest candidate is the one that allocates the full total.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    )
    weight = F.greatest(settings.weights(F.col("source"), F.col("number")), F.lit(0.0))
    sources = sources.withColumns(
        {"weight": weight, "cap": F.col("source_size") * settings.max_passes}
    )

    cap_ratio_window = Window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "number"
    )
    full_window = cap_ratio_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_tokens = F.sum("cap").over(
        cap_ratio_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("cap")
    uncapped_weight = F.sum("weight").over(
        Window.orderBy(
            F.try_divide("cap", "weight").desc_nulls_first(), F.desc("number")
        )
    )
    total_tokens = F.sum("source_size").over(full_window) * settings.scale
    sources = sources.withColumn(
        "level", F.try_divide(total_tokens - capped_tokens, uncapped_weight)
    )
    level = F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    target = F.least(F.col("cap").cast("double"), level * F.col("weight"))
    return sources.select("source", "number", "source_size", target.alias("target"))


def _compute_quotas(targets: DataFrame, block_tokens: int) -> DataFrame:
    """Compute each source's token quota, draw count and global draw offset (``first_ticket``)."""
    quotas = (
        targets.selectExpr(
            "number", "source_size", "CAST(round(target) AS LONG) AS quota"
        )
        .filter("quota > 0")
        .withColumn(
            "n_blocks", F.expr(f"(source_size + {block_tokens - 1}) DIV {block_tokens}")
        )
    )
    n_draws_sql = f"(quota DIV source_size) * n_blocks + (quota % source_size + {block_tokens - 1}) DIV {block_tokens}"
    return quotas.withColumn("n_draws", F.expr(n_draws_sql)).withColumns(
        {
            "first_ticket": F.sum("n_draws").over(Window.orderBy("number"))
            - F.col("n_draws"),
            "n_tickets": F.sum("n_draws").over(Window.partitionBy()),
        }
    )


def _repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame before an explode. An explicit count prevents AQE from coalescing it."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _count_blocks_per_shard(quotas: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the ``count`` of blocks that each ``shard`` draws from each source ``number``.

    Samples without replacement by permuting all required draws and assigning them to shards. This
    gives multinomial counts conditioned on their totals, so every source meets its target exactly.
    """
    draw_batches = quotas.withColumn(
        "run", F.expr(f"explode(sequence(0L, n_draws - 1, {_DRAWS_PER_ROW}L))")
    )
    draw_index = F.expr(
        f"explode(sequence(run, least(run + {_DRAWS_PER_ROW}, n_draws) - 1))"
    )
    draws = _repartition_for_explode(draw_batches, "number", "run").withColumn(
        "ticket", draw_index
    )
    slot = permute_index(
        F.col("first_ticket") + F.col("ticket"),
        F.col("n_tickets"),
        F.lit(settings.seed),
    )
    slots = draws.select("number", slot.alias("slot"))
    return slots.groupBy(
        "number", F.expr(f"slot DIV {settings.shard_blocks}").alias("shard")
    ).count()


def _assign_blocks_to_slots(quotas: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per shard slot, with its assigned ``block`` and token count (``takes``).

    Each pass over a source has its own permutation of the full blocks, followed by the trailing partial
    block. The source's final draw is truncated to fit its quota.
    """
    block_tokens = settings.block_tokens
    cumulative_draws = F.sum("count").over(
        Window.partitionBy("number").orderBy("shard")
    )
    counts = _count_blocks_per_shard(quotas, settings).withColumn(
        "drawn", cumulative_draws
    )
    draws = (
        _repartition_for_explode(
            counts.join(broadcast_if_small(quotas, row_bytes=64), "number"),
            "shard",
            "number",
        )
        .withColumn("draw", F.expr("explode(sequence(drawn - count, drawn - 1))"))
        .withColumns(
            {"pass": F.expr("draw DIV n_blocks"), "step": F.expr("draw % n_blocks")}
        )
    )
    n_full_blocks = F.expr(f"source_size DIV {block_tokens}")
    step = F.col("step")
    seed = F.lit(settings.seed)
    block = F.when(
        step < n_full_blocks,
        permute_index(step, n_full_blocks, seed, F.col("number"), F.col("pass")),
    )
    remaining_tokens = (
        F.expr("least(source_size, quota - pass * source_size)") - step * block_tokens
    )
    return draws.select(
        "shard",
        F.xxhash64(seed, "number", "draw").alias("position"),
        "number",
        "pass",
        block.otherwise(step).alias("block"),
        F.least(remaining_tokens, F.lit(block_tokens)).alias("takes"),
    )


def _map_documents_to_blocks(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per document and ``block`` it overlaps; ``lead`` is its start relative to the block."""
    block_tokens = settings.block_tokens
    non_empty_docs = documents.filter("size > 0").select(
        "number", "doc_id", "size", "copy"
    )
    doc_offsets = with_shuffled_offsets(
        non_empty_docs,
        "number",
        ["doc_id", "size", "copy"],
        F.col("size"),
        "at",
        settings.seed,
    )
    blocks = F.expr(
        f"explode(sequence(at DIV {block_tokens}, (at + size - 1) DIV {block_tokens}))"
    )
    return doc_offsets.withColumn("block", blocks).withColumn(
        "lead", F.col("at") - F.col("block") * block_tokens
    )


_DOCUMENT_COLUMNS = ["number", "doc_id", "size", "copy"]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan returned by ``mix_sources``.

    Each row of ``pieces`` places ``length`` tokens of a document, beginning at ``start``, at ``offset``
    in a block. The blocks of a ``shard`` are read in ``position`` order.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source size, source target and sampled tokens (``taken``)."""
        sampled_counts = self.pieces.groupBy(*_DOCUMENT_COLUMNS).agg(
            F.sum("length").alias("taken")
        )
        doc_usage = join_on(
            self.documents, sampled_counts, _DOCUMENT_COLUMNS, "left"
        ).fillna(0, "taken")
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(
        self,
        docs: DataFrame,
        tokens: Column | None = None,
        id_col: str = "doc_id",
        source_col: str = "source",
    ) -> DataFrame:
        """Build the training blocks, each with its ``shard``, ``position``, ``source`` and ``tokens``.

        ``tokens`` is the array whose length was used to plan the mix, and defaults to the words. Only a
        source's last block and last draw can be partial. Rows with the same id, source and size are
        deduplicated by keeping the minimum token array.
        """
        tokens = split_words(clean_text("text")) if tokens is None else tokens
        doc_tokens = docs.select(id_col, F.col(source_col).cast("string"), tokens).toDF(
            "doc_id", "source", "all"
        )
        join_key = F.struct("doc_id", "source", "size").alias("key")
        doc_tokens = (
            doc_tokens.withColumn("size", F.size("all").cast("long"))
            .groupBy(join_key)
            .agg(F.min("all").alias("all"))
        )
        sources = broadcast_if_small(
            self.sources.select("number", "source"), row_bytes=256
        )
        pieces = (
            self.pieces.join(sources, "number")
            .withColumn("key", join_key)
            .join(doc_tokens.hint("merge"), "key")
        )

        token_slice = F.slice(
            "all", (F.col("start") + 1).cast("int"), F.col("length").cast("int")
        )
        sorted_slices = F.sort_array(
            F.collect_list(F.struct("offset", token_slice.alias("cut")))
        )
        return pieces.groupBy("shard", "position", "source").agg(
            F.flatten(sorted_slices["cut"]).alias("tokens")
        )

    def whole_documents(self, docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
        """Return whole rows of ``docs`` in mix order, once per sampled block containing their middle token.

        Targets are met except for error from documents that span a block boundary. Rows are joined by
        id, so rows with a null id are dropped and rows with the same id are deduplicated.
        """
        contains_midpoint = F.expr(
            "size DIV 2 >= start AND size DIV 2 < start + length"
        )
        sort_key = F.struct("shard", "position", "offset").alias("place")
        sampled_ids = materialize(
            self.pieces.filter(contains_midpoint).select("doc_id", sort_key)
        )
        unique_docs = deduplicate_by_id(docs, id_col).select(
            F.col(id_col).alias("doc_id"), F.struct("*").alias("row")
        )
        mixed_docs = unique_docs.join(
            broadcast_if_small(sampled_ids, row_bytes=128), "doc_id"
        )
        return mixed_docs.orderBy("place").select("row.*")


def mix_sources(
    docs: DataFrame,
    settings: MixSettings,
    size: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix that meets each source's token target exactly. ``size`` defaults to the word count.

    The budget, ``scale`` times the total size, is allocated by weight, and any excess over a source's
    cap is redistributed to the others. No token repeats until its source is exhausted. The result is
    deterministic for the same rows and seed, regardless of partitioning.

    Null sources and null ids are treated as regular values. Null and empty texts have size 0 and are
    never sampled, and long texts span multiple blocks. Duplicate rows count as separate documents.
    Empty input produces an empty mix.
    """
    configure_session(docs.sparkSession)
    size = F.size(split_words(clean_text("text"))) if size is None else size
    sizes = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    copy_counts = sizes.groupBy("doc_id", "source", "size").count()
    sizes = materialize(
        copy_counts.withColumn("copy", F.expr("explode(sequence(1L, count))")).drop(
            "count"
        )
    )
    targets = materialize(_compute_targets(sizes, settings))
    documents = join_on(sizes, broadcast_if_small(targets, row_bytes=256), ["source"])

    # Force a sort-merge join: the draws are exploded from a tiny table, so Spark would underestimate
    # their size and broadcast them.
    draws = _assign_blocks_to_slots(
        materialize(_compute_quotas(targets, settings.block_tokens)), settings
    ).hint("merge")
    pieces = (
        _map_documents_to_blocks(documents, settings)
        .join(draws, ["number", "block"])
        .filter("lead < takes")
    )
    span_exprs = (
        "greatest(lead, 0) AS offset",
        "greatest(-lead, 0) AS start",
        "least(lead + size, takes) - greatest(lead, 0) AS length",
    )
    pieces = pieces.selectExpr(
        "shard", "position", "pass", "block", *_DOCUMENT_COLUMNS, *span_exprs
    )
    return MixPlan(targets, documents, pieces)
