"""Training dialogues from every participant's point of view.

A conversation among several speakers teaches a model to answer as each of them: for every
participant the dialogue is rendered once with that speaker as the assistant and all others as
named users, and only the assistant's words are marked for training.

The result has a row for each turn of each rendering, with its place in the whole text, so that a
very long conversation is never gathered in one row or task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxroll.llm.common import read_raw

#: Turns whose lengths are summed together; the sums of such blocks are then summed in turn.
BLOCK_TURNS = 1_000


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Renders ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) once for each participant.

    ``assistant``
        The participant whose view this is: any role but ``system``; a NULL role speaks as ``unknown``.
    ``role``, ``name``
        The turn's part in this view: ``assistant``, ``user`` with the speaker's name, or ``system``.
    ``segment``, ``start``
        The rendered turn and its place in the dialogue, in characters.  Segments in order of
        ``start`` are the whole dialogue.
    ``train_from``, ``train_to``
        The characters of the dialogue to learn from: the words of the assistant with the mark that
        ends them.  NULL for all other turns.

    Turns are ordered by ``turn`` (NULL last), then role and text; repeated rows are repeated turns.
    A NULL text is an empty turn, and rows without a ``conv_id`` form one conversation.  Marks inside a
    text or a speaker's name are broken up, and line breaks in a name become spaces, so that neither can
    pretend to be a turn; ``assistant`` and ``name`` keep the name as it is.  A conversation of system
    messages only has no participants and no rows.  Other columns play no part.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"),
                        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("said"))
    views = (said.where("speaker <> 'system'")
             .select(F.col("conv_id").alias("of"), F.col("speaker").alias("assistant")).distinct())
    role = (F.when(F.col("speaker") == "system", "system")
            .when(F.col("speaker") == F.col("assistant"), "assistant").otherwise("user"))
    shown = F.regexp_replace(F.regexp_replace("speaker", r"[\r\n]+", " "), r"\|(?=>)|(?<=<)\|", " | ")
    head = F.concat(F.lit("<|"), F.col("role"),
                    F.when(F.col("role") == "user", F.concat(F.lit(" "), shown)).otherwise(""),
                    F.lit("|>\n"))
    rendered = (said.join(views, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
                .withColumn("role", role)
                .withColumn("head", head)
                .withColumn("segment", F.concat("head", "said", F.lit("<|end|>\n")))
                .withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS)))

    view = ["conv_id", "assistant"]
    before = Window.partitionBy(*view).orderBy(F.asc_nulls_last("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rendered.groupBy(*view, "block").agg(F.sum(F.length("segment")).alias("size"))
              .select(*(F.col(c).alias(f"{c}_") for c in (*view, "block")),
                      F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base")))
    within = (Window.partitionBy(*view, "block").orderBy(F.asc_nulls_last("turn"), "speaker", "said")
              .rowsBetween(Window.unboundedPreceding, -1))
    same = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in (*view, "block")]
    start = F.col("base") + F.coalesce(F.col("earlier"), F.lit(0))
    trained = F.col("role") == "assistant"
    return (rendered.withColumn("earlier", F.sum(F.length("segment")).over(within))
            .join(blocks, same).withColumn("start", start)
            .select(*view, "turn", "role", F.when(F.col("role") == "user", F.col("speaker")).alias("name"),
                    "segment", "start",
                    F.when(trained, F.col("start") + F.length("head")).alias("train_from"),
                    F.when(trained, F.col("start") + F.length("segment") - 1).alias("train_to")))


def conversation_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation, rendered for each of its participants as the assistant."""
    return rotate_perspectives(read_raw(spark, root, "conversations"))
