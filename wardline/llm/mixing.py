"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source's documents are laid end to end in a seeded order, as often as they may be repeated, and cut into
blocks of equally many words. The blocks of the mix are seats. A source's claim to its n-th seat is its target over
2n - 1, and the highest claims win. Taken in that order, every run of seats is itself close to the targets, so
consecutive runs make shards with integer quotas. Each source then fills its seats with blocks in a seeded order,
using all of its text before it uses any again.

A source claims no more full blocks than fit into its target. What it then lacks is apportioned in the same way in
tiers of ever smaller blocks, down to single words, so that even the smallest source meets its target. These are cut
from the next full block that it draws, and have shards of their own at the end of the mix.

Neither the number of sources nor the size of one is bounded: all ranks and running totals are computed in slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.text import map_lookup
from wardline.llm.documents import KEY, document_key, stored
from wardline.llm.expressions import (
    slice_words,
    let,
    split_words_with_whitespace,
    word_count,
)
from wardline.operators.joins import join_lookup
from wardline.operators.ordering import row_numbers, running_totals

# Each tier's blocks are this many times smaller than those of the one before.
TIER_RATIO = 32

ROW_COLUMNS = ("source", "offset", "size")
PIECE_COLUMNS = ("shard", "slot", "position", "start", "words")


@dataclass(frozen=True)
class MixConfig:
    """The mix has ``share`` times the words of the corpus, and no word more than ``max_repeats`` times."""

    share: float = 1.0
    max_repeats: int = 3
    max_block_words: int = 1024
    blocks_per_shard: int = 4096
    seed: int = 0

    @property
    def tiers(self) -> list[int]:
        """The words in a block of each tier."""
        sizes = [self.max_block_words]
        while sizes[-1] > 1:
            sizes.append(ceil(sizes[-1] / TIER_RATIO))
        return sizes


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    - ``rows``: each input row's ``doc_id``, ``source`` and ``size``, and its ``offset`` within its source.
    - ``targets``: each ``source`` with its ``source_size`` and ``target`` in words.
    - ``quotas``: the ``blocks`` that each ``source`` gives to each ``shard``, whose blocks all have ``block_words``.
    - ``pieces``: the ``words`` from word ``start`` of a row that lie at a ``position`` in a ``slot`` of a ``shard``.
    """

    rows: DataFrame
    targets: DataFrame
    quotas: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Per input row, its ``size``, its source's size and target, and the words ``taken``, repeats counted."""
        taken = self.pieces.groupBy(*ROW_COLUMNS).agg(F.sum("words").alias("taken"))
        rows = join_lookup(
            join_lookup(self.rows, taken, ROW_COLUMNS),
            self.targets.drop("source_size"),
            ["source"],
        )
        return rows.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Each piece with its ``doc_id``, ``source`` and ``text``, cut from the ``docs`` behind the plan."""
        pieces = self.pieces.groupBy(*KEY, *ROW_COLUMNS).agg(
            F.collect_list(F.struct(*PIECE_COLUMNS)).alias("pieces")
        )
        documents = docs.select("doc_id", *document_key(), "text").dropDuplicates(
            list(KEY)
        )

        def cut(spaced: Column) -> Column:
            return F.transform(
                "pieces",
                lambda piece: piece.withField(
                    "text", slice_words(spaced, piece.start, piece.start + piece.words)
                ),
            )

        cut_pieces = let(split_words_with_whitespace(F.col("text")), cut)
        return documents.join(pieces, list(KEY)).select(
            "doc_id", "source", F.inline(cut_pieces)
        )


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Give the sources, in code point order with null last, the weights of a repeating pattern."""
    source = F.col("source")
    ranked = row_numbers(
        stored(docs.select("source").distinct()), [], [source.isNull(), source], "rank"
    )
    weight = F.lit([float(value) for value in pattern])[
        ((F.col("rank") - 1) % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` by the ``weight`` that ``weights`` gives each ``source`` in one row.

    Sources share the words by weight. A target stops at ``max_repeats`` times its source, and the excess is shared
    among the others. A source without a positive weight gives nothing, and null is a source like any other.

    Null and empty texts have size 0 and are not taken. A long text is spread over many blocks. Repeated rows and
    ids are separate documents. Equal claims go to the source that sorts first. Other columns are ignored, an empty
    table gives an empty mix, and the same rows and seed give the same mix however they are partitioned.
    """
    sized = stored(
        docs.select(
            "doc_id", *document_key(), "source", word_count(F.col("text")).alias("size")
        )
    )
    seeded_order = [F.xxhash64(F.lit(recipe.seed), "doc_digest"), *KEY]
    laid_out = running_totals(sized, ["source"], seeded_order, {"end": F.col("size")})
    offset = F.col("end") - F.col("size")
    rows = stored(
        laid_out.select(
            *sized.columns,
            offset.alias("offset"),
            F.col("end_total").alias("source_size")
        )
    )

    targets = stored(_compute_source_targets(sized, weights, recipe))
    wanted = targets.filter(F.col("target") > 0)
    pieces = _split_rows_into_blocks(
        join_lookup(rows, wanted, ["source"], "left_semi"), recipe
    )
    blocks = stored(
        pieces.filter(F.col("position") == 0).select(
            "source", "block", "repeat", "is_short"
        )
    )
    quotas = stored(_allocate_slots(blocks, wanted, recipe))
    seated = join_lookup(
        pieces,
        _select_blocks(blocks, quotas, recipe).hint("merge"),
        ["source", "block"],
        "inner",
    )
    return MixPlan(
        rows,
        targets,
        quotas,
        stored(_trim_to_slots(seated).select(*KEY, *ROW_COLUMNS, *PIECE_COLUMNS)),
    )


def _compute_source_targets(
    sized: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Every source gets the same words per unit of weight, or its limit if that is less.

    Take the sources in the order in which they reach their limits. Supposing that those before one have reached
    theirs gives a rate for the rest. No such rate is above the true one, and the right guess equals it.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    positive = weights.select("source", F.col("weight").cast("double")).filter(
        F.nanvl("weight", F.lit(0.0)) > 0
    )
    sources = stored(join_lookup(sizes, positive, ["source"]))
    words = recipe.share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    weight = F.col("weight")
    limit = F.col("source_size") * recipe.max_repeats
    weighted = sources.filter(weight.isNotNull())
    so_far = running_totals(
        weighted, [], [limit / weight, "source"], {"limits": limit, "weights": weight}
    )
    rate = (words - (F.col("limits") - limit)) / (
        F.col("weights_total") - F.col("weights") + weight
    )
    words_per_weight = so_far.agg(F.max(rate)).first()[0] or 0.0
    target = F.least(F.zeroifnull(weight) * words_per_weight, limit.cast("double"))
    return sources.select("source", "source_size", target.alias("target"))


def _split_rows_into_blocks(rows: DataFrame, recipe: MixConfig) -> DataFrame:
    """Where each repeat of each row falls among its source's blocks, of which only the last may be short."""
    block_words = recipe.max_block_words
    repeated = rows.filter(F.col("size") > 0).withColumn(
        "repeat", F.explode(F.lit(list(range(recipe.max_repeats))))
    )
    begins = F.col("repeat") * F.col("source_size") + F.col("offset")
    ends = begins + F.col("size")
    touched = F.sequence(
        F.floor(begins / block_words), F.floor((ends - 1) / block_words)
    )
    block_begins = F.col("block") * block_words
    piece_begins = F.greatest(begins, block_begins)
    piece_ends = F.least(ends, block_begins + block_words)
    return repeated.withColumn("block", F.explode(touched)).withColumns(
        {
            "position": piece_begins - block_begins,
            "start": piece_begins - begins,
            "words": piece_ends - piece_begins,
            "is_short": block_begins + block_words
            > F.col("source_size") * recipe.max_repeats,
        }
    )


def _allocate_slots(
    blocks: DataFrame, targets: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Award each tier's seats by highest quotients. ``first_word`` counts what a source gave before a quota."""
    size = F.col("block_words")
    seat = F.col("seat")
    lacking = F.col("lacking")
    needs = targets.select(
        "source", F.inline(_demand_by_tier(F.col("target"), recipe.tiers))
    )
    totals = needs.groupBy(size).agg(
        F.least(F.sum("claims"), F.round(F.sum(lacking / size)).cast("bigint"))
    )
    seats = dict.fromkeys(recipe.tiers, 0) | dict(totals.collect())
    first_shards = accumulate(
        (ceil(count / recipe.blocks_per_shard) for count in seats.values()), initial=0
    )

    # A large source has too many claims to list in one row, so those to full blocks are numbered by its blocks.
    is_full = size == recipe.max_block_words
    full = join_lookup(
        blocks.select("source", F.col("block").alias("seat")),
        needs.filter(is_full),
        ["source"],
        "inner",
    )
    small = needs.filter(~is_full).withColumn(
        "seat", F.explode(F.sequence(F.lit(0), "claims"))
    )
    claims = full.unionByName(small).filter(seat < F.col("claims"))
    ranked = row_numbers(
        stored(claims),
        ["block_words"],
        [-lacking / (2 * seat + 1), "source", "seat"],
        "rank",
    )
    first_shard = map_lookup(size, dict(zip(seats, first_shards, strict=False)))
    shard = first_shard + F.floor((F.col("rank") - 1) / recipe.blocks_per_shard)
    won = ranked.filter(F.col("rank") <= map_lookup(size, seats)).groupBy(
        shard.alias("shard"), "source", size
    )
    return won.agg(
        F.count("*").alias("blocks"),
        F.min(F.col("given") + seat * size).alias("first_word"),
    )


def _demand_by_tier(target: Column, tiers: Sequence[int]) -> Column:
    """Per tier, the words already ``given``, those still ``lacking``, and the number of ``claims`` to them."""
    needs, lacking = [], target
    for size in tiers:
        fields = {
            "block_words": F.lit(size),
            "given": F.round(target - lacking).cast("bigint"),
            "lacking": lacking,
            "claims": (
                F.ceil(lacking) if size == 1 else F.floor(F.floor(lacking) / size)
            ),
        }
        needs.append(F.struct(*(value.alias(name) for name, value in fields.items())))
        lacking %= size
    return F.array(*needs)


def _select_blocks(
    blocks: DataFrame, quotas: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Each seat's ``shard`` and ``slot``, and the drawn block in which it begins after ``skipped`` words.

    A shard's blocks are shuffled among its slots.
    """
    ticket = F.xxhash64(F.lit(recipe.seed), "source", "block")
    word = F.col("word")
    drawn = row_numbers(
        blocks, ["source"], ["is_short", "repeat", ticket, "block"], "draw"
    )
    last_word = F.col("first_word") + (F.col("blocks") - 1) * F.col("block_words")
    seats = quotas.withColumn(
        "word", F.explode(F.sequence("first_word", last_word, "block_words"))
    ).select(
        "source",
        "shard",
        "block_words",
        (F.floor(word / recipe.max_block_words) + 1).alias("draw"),
        (word % recipe.max_block_words).alias("skipped"),
    )
    # The planner would judge the seats by the few quotas that they come from, and broadcast them.
    seated = join_lookup(
        drawn.select("source", "block", "draw"),
        seats.hint("merge"),
        ["source", "draw"],
        "inner",
    )
    in_shard = Window.partitionBy("shard").orderBy(
        F.xxhash64(ticket), "source", "block", "skipped"
    )
    return seated.withColumn("slot", F.row_number().over(in_shard) - 1)


def _trim_to_slots(seated: DataFrame) -> DataFrame:
    """The part of each piece that lies within its seat, which for a full block is all of it."""
    position = F.col("position")
    skipped = F.col("skipped")
    begins = F.greatest(position, skipped)
    ends = F.least(position + F.col("words"), skipped + F.col("block_words"))
    part = {
        "position": begins - skipped,
        "start": F.col("start") + begins - position,
        "words": ends - begins,
    }
    return seated.filter(begins < ends).withColumns(part)
