"""Count the items shared by each pair of owners without a per-item self-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headpond.functions.sql import alias_expressions
from headpond.operators.salting import pair_up
from headpond.session import materialize


def count_shared_items(
    memberships: DataFrame, owner_id: str, item_id: str
) -> DataFrame:
    """Return the ``shared`` item count for each pair with ``owner_id < other_id``, given distinct (owner, item) rows.

    Items with the same owner set, identified by a 128-bit digest, are first collapsed into one weighted item.
    Weights are decomposed into powers of two, and items with equal weight and similar owners are packed
    into 64-bit bitsets, so that two owners are compared one block at a time. ``memberships`` is read twice.
    """
    digest_exprs = {
        f"digest_{seed}": f"bit_xor(xxhash64({seed}, {owner_id}))" for seed in (0, 1)
    }
    owner_sets = memberships.groupBy(item_id).agg(
        F.expr("count(*) AS owners"),
        F.expr(f"min({owner_id}) AS first_owner"),
        *map(F.expr, alias_expressions(digest_exprs)),
    )
    weighted_items = (
        owner_sets.filter("owners > 1")
        .groupBy("first_owner", *digest_exprs)
        .agg(F.expr(f"min({item_id}) AS {item_id}"), F.expr("count(*) AS items"))
        .selectExpr(
            "*",
            "explode(filter(sequence(0, 62), power -> getbit(items, power) = 1)) AS power",
        )
    )
    sort_keys = ["first_owner", "power", item_id]
    slots = weighted_items.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    slots = materialize(
        slots.selectExpr(item_id, "power", "monotonically_increasing_id() AS slot")
    )
    blocks = memberships.join(slots, item_id).groupBy(
        owner_id, "power", F.expr("slot div 64 AS block")
    )
    blocks = materialize(
        blocks.agg(F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))
    )
    return (
        pair_up(
            blocks,
            blocks.toDF("other_id", "power", "block", "other_bits"),
            ["power", "block"],
            owner_id,
        )
        .filter(f"{owner_id} < other_id AND bits & other_bits != 0")
        .groupBy(owner_id, "other_id")
        .agg(
            F.expr(
                "sum(shiftleft(bigint(bit_count(bits & other_bits)), power)) AS shared"
            )
        )
    )
