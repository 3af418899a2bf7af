"""Chat conversations, freed of their earlier snapshots and rendered as text.

Chat logs often store a conversation again after every turn. A rolling hash
over the turns gives every opening of a conversation a value; a logged
conversation whose value is also that of a longer one's opening is an
earlier snapshot of it and is dropped before rendering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import stored


def whole_conversations(turns: DataFrame) -> DataFrame:
    """The longest version of each conversation, as ``conv_id``, ``turns`` and ``n_turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by number, then role and text; repeated rows count once. A NULL
    role reads as ``unknown`` and a NULL text as empty; rows without a
    ``conv_id`` are left out. Of equal conversations the smallest id stays.
    A snapshot that ends between turns of equal number and role may stay too,
    because there the search for snapshots goes by hashes of the texts.

    Which conversations stay is told from hashes alone; texts are shuffled
    once, and only those that stay.
    """
    said = (
        turns.where(F.col("conv_id").isNotNull())
        .select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("mark", F.xxhash64("role", "text"))
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "mark")
    openings = stored(
        said.select("conv_id", "turn", "role", "mark")
        .distinct()
        .withColumn("n_turns", F.row_number().over(order))
        .select(
            "conv_id",
            "n_turns",
            F.bit_xor(F.xxhash64("n_turns", "mark")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("value"),
            F.lead("n_turns").over(order).isNull().alias("whole"),
        ),
        "conversations",
    )
    single = openings.where("whole").groupBy("n_turns", "value").agg(F.min("conv_id").alias("conv_id"))
    longer = openings.where("not whole").select("n_turns", "value").distinct()
    kept = single.join(longer, ["n_turns", "value"], "left_anti")
    return (
        said.join(kept.select("conv_id"), "conv_id", "left_semi")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
        .select("conv_id", "turns", F.size("turns").alias("n_turns"))
    )


def render_conversations(turns: DataFrame, opening: str = "<|{role}|>\n", closing: str = "<|end|>\n") -> DataFrame:
    """Render each whole conversation as one training text: ``conv_id``, ``n_turns`` and ``text``.

    Each turn is its text between ``opening``, in which ``{role}`` stands for
    its role, and ``closing``.
    """
    before, _, after = opening.partition("{role}")
    rendered = F.transform("turns", lambda t: F.concat(F.lit(before), t["role"], F.lit(after), t["text"], F.lit("\n" + closing)))
    return whole_conversations(turns).select("conv_id", "n_turns", F.array_join(rendered, "").alias("text"))
