"""Browser session analysis: script progress, attribution, funnels and topic transitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions.text import extract_product
from cartwake.functions.times import SECOND, micros_between, seconds_between, utc_date
from cartwake.operators.ranking import compute_exact_median
from cartwake.operators.sequences import (
    Sequences,
    count_before,
    first_after,
    last_before,
)
from cartwake.storage import materialize

SESSION_ORDER = ("step_no", "action_id")

# The topics that the scripted shopper publishes to in a complete run, in order.
SHOPPING_SCRIPT = (
    "page_loaded",
    "product_searched",
    "product_clicked",
    "warranty_selected",
    "added_to_cart",
    "product_availability",
    "product_searched",
    "added_to_cart",
    "product_searched",
    "added_to_cart",
    "product_searched",
    "product_clicked",
    "page_loaded",
    "product_variant_selected",
    "added_to_cart",
    "product_searched",
    "added_to_cart",
    "product_searched",
    "product_clicked",
    "added_to_cart",
    "product_availability",
    "cart_viewed",
    "checking_out",
)

FUNNEL_STAGES = (
    "page_loaded",
    "product_searched",
    "product_clicked",
    "added_to_cart",
    "cart_viewed",
    "checking_out",
)


def order_session_actions(actions: DataFrame, *columns: Column | str) -> Sequences:
    """Return each session's deduplicated actions with `columns`, slicing large crawler sessions."""
    df = actions.select("session_id", *SESSION_ORDER, *columns)
    return Sequences.of_distinct(df, "session_id", SESSION_ORDER)


def compute_script_progress(
    actions: DataFrame, script: Sequence[str] = SHOPPING_SCRIPT
) -> DataFrame:
    """Count the script steps each session matches, and label it complete, stopped or deviated."""
    steps = F.lit(list(script))
    position = F.col("position")
    script_topic = F.get(steps, F.least(position, F.lit(len(script))).cast("int"))
    mismatch_position = F.when(~F.col("topic").eqNullSafe(script_topic), position)
    expected = F.col("expected_topic")
    found = F.col("found_topic")
    outcome = F.when(found.isNotNull(), "deviated").when(expected.isNull(), "complete")
    return (
        order_session_actions(actions, "topic")
        .scan(position=count_before())
        .groupBy("session_id")
        .agg(
            F.count("*").alias("action_count"),
            F.coalesce(F.min(mismatch_position), F.count("*"))
            .cast("int")
            .alias("steps_matched"),
            F.min_by("topic", mismatch_position).alias("found_topic"),
        )
        .withColumn("expected_topic", F.get(steps, "steps_matched"))
        .select("session_id", "action_count", "steps_matched", expected, found)
        .withColumn("outcome", outcome.otherwise("stopped"))
    )


def attribute_adds(actions: DataFrame) -> DataFrame:
    """Attribute each cart add to the last preceding search, and flag whether a checkout follows."""
    topic = F.col("topic")
    search = F.when(
        topic == "product_searched", F.struct("action_id", "value", "acted_at")
    )
    sequences = order_session_actions(
        actions.filter(topic.isin("product_searched", "added_to_cart", "checking_out")),
        "topic",
        "acted_at",
        F.when(topic == "product_searched", F.col("value")).alias("value"),
        F.when(topic == "added_to_cart", extract_product()).alias("product"),
    )
    return (
        sequences.scan(
            search=last_before(search),
            checkout=first_after(F.when(topic == "checking_out", True)),
        )
        .filter(topic == "added_to_cart")
        .select(
            "action_id",
            "session_id",
            "product",
            F.col("search.action_id").alias("search_action_id"),
            F.col("search.value").alias("search_text"),
            seconds_between("search.acted_at", "acted_at").alias(
                "seconds_since_search"
            ),
            F.col("checkout").isNotNull().alias("checked_out"),
        )
    )


def compute_funnel(
    actions: DataFrame, stages: Sequence[str] = FUNNEL_STAGES
) -> DataFrame:
    """Compute daily session counts and conversion rates for each stage of an ordered funnel."""
    session_counts = [
        F.count_if(F.col("reached") >= stage_no) for stage_no in range(len(stages) + 1)
    ]
    stage_metrics = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(topic).alias("topic"),
            session_counts[stage_no].alias("session_count"),
            F.try_divide(session_counts[stage_no], session_counts[stage_no - 1]).alias(
                "conversion"
            ),
        )
        for stage_no, topic in enumerate(stages, start=1)
    ]
    return (
        _count_stages_reached(actions, stages)
        .groupBy(utc_date("started_at").alias("session_date"))
        .agg(F.array(*stage_metrics).alias("stages"))
        .select("session_date", F.inline("stages"))
    )


def _count_stages_reached(actions: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Return each session's start time and the number of stages it `reached` in order.

    Slices are processed independently, so progress in earlier slices is unknown. For each stage, a
    slice records the minimum number of stages that must be complete at its start for that stage to
    be complete at its end. These small summaries, at most one per slice, are then reduced in order.
    """
    sequences = order_session_actions(actions, "topic", "acted_at")
    running_window = Window.partitionBy(*sequences.parts).orderBy(*SESSION_ORDER)
    df, prerequisites = sequences.rows, [F.lit(0)]
    for stage_no, topic in enumerate(stages, start=1):
        prerequisite = F.when(F.col("topic") == topic, prerequisites[-1]).otherwise(
            stage_no
        )
        df = df.withColumn(f"need_{stage_no}", F.min(prerequisite).over(running_window))
        prerequisites.append(F.col(f"need_{stage_no}"))

    def apply_slice_summary(completed: Column, summary: Column) -> Column:
        return F.size(
            F.filter(summary["needs"], lambda required: required <= completed)
        )

    slices = df.groupBy(*sequences.parts).agg(
        F.min("acted_at").alias("started_at"),
        F.array(*map(F.min, prerequisites[1:])).alias("needs"),
    )
    summaries = F.sort_array(F.collect_list(F.struct(*sequences.parts, "needs")))
    return slices.groupBy("session_id").agg(
        F.min("started_at").alias("started_at"),
        F.aggregate(summaries, F.lit(0), apply_slice_summary).alias("reached"),
    )


def compute_topic_transitions(actions: DataFrame) -> DataFrame:
    """Compute topic transition frequencies and median durations; a null `to_topic` is session end."""
    micros = micros_between("acted_at", "next.acted_at")
    transition = F.struct(
        F.col("topic").alias("from_topic"), F.col("next.topic").alias("to_topic")
    )
    duration_counts = materialize(
        order_session_actions(actions, "topic", "acted_at")
        .scan(next=first_after(F.struct("topic", "acted_at")))
        .groupBy(transition.alias("move"), F.when(micros >= 0, micros).alias("micros"))
        .count()
    )
    from_topic_total = F.sum("move_count").over(Window.partitionBy("move.from_topic"))
    return (
        duration_counts.groupBy("move")
        .agg(F.sum("count").alias("move_count"))
        .join(
            compute_exact_median(duration_counts, "move", "micros", "count"),
            "move",
            "left",
        )
        .select(
            "move.*",
            "move_count",
            (F.col("move_count") / from_topic_total).alias("move_share"),
            (F.col("median") / SECOND).alias("median_seconds"),
        )
    )
