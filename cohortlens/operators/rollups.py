"""Aggregate the click and submission logs to one row per enrolment or student.

The click log is by far the largest table, and counting distinct sites is its costliest operation.
Site ids are therefore grouped in blocks of 64, with each block's visited sites stored as a bitmap.
A course's site ids are close together, so this shuffles far fewer rows than one per visited site.
The count is exact for any ids, and map-side aggregation limits skew: an account with a third of
the log emits only a few rows from each task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.numeric import finite_or_null
from cohortlens.schema import COURSE_KEY, ENROLMENT_KEY

ACTIVITY_COLUMNS = ["vle_total_clics", "vle_interacciones", "vle_sitios"]
SCORE_COLUMNS = ["score_medio", "n_evaluaciones", "n_banked"]
BLOCK_KEY = [*ENROLMENT_KEY, "site_block"]
SCORE_SUM_KEY = [*ENROLMENT_KEY, "awaited_assessment"]

# A block group (the "shelf" column) is eight adjacent blocks, each with its own bitmap column.
BLOCK_GROUP_BITS = 3

# Selects 1,024 HyperLogLog registers, for which an error of 10% is three standard errors.
SITE_ESTIMATE_ERROR = 0.035

# Use small tasks while Spark can write their shuffle unbuffered, then grow them to full size.
RECORDS_PER_SMALL_TASK = 1_000_000
RECORDS_PER_TASK = 5_000_000
UNBUFFERED_TASKS = 200

# A hot key is a student whose records exceed this share of a task. A fixed-size sketch finds them.
HOT_KEY_TASK_FRACTION = 0.25
MAX_TRACKED_STUDENTS = 1000


def click_totals() -> list[Column]:
    """Return aggregate expressions for total clicks and record count."""
    return [
        F.sum("sum_click").alias("vle_total_clics"),
        F.count("*").alias("vle_interacciones"),
    ]


def activity_per_enrolment(clicks: DataFrame) -> DataFrame:
    """Count clicks, records and distinct sites per enrolment key found in the log.

    Adjacent blocks are packed into one row, so each task holds and shuffles few rows per enrolment.
    """
    bitmap_cols = [f"visited_{offset}" for offset in range(2**BLOCK_GROUP_BITS)]
    bitmap_aggs = (
        F.bit_or(
            F.when(F.col("place") == offset, F.col("site_bit")).otherwise(0)
        ).alias(name)
        for offset, name in enumerate(bitmap_cols)
    )
    return (
        clicks.withColumns(
            {
                "shelf": F.shiftright(_site_block(), BLOCK_GROUP_BITS),
                "place": _site_block().bitwiseAND(len(bitmap_cols) - 1),
                "site_bit": _site_bit(),
            }
        )
        .groupBy(*ENROLMENT_KEY, "shelf")
        .agg(*click_totals(), *bitmap_aggs)
        .withColumn("vle_sitios", sum(map(F.bit_count, bitmap_cols)))
        .groupBy(ENROLMENT_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ACTIVITY_COLUMNS[:2]),
            F.coalesce(F.sum("vle_sitios"), F.lit(0)).alias("vle_sitios"),
        )
    )


def site_blocks(clicks: DataFrame) -> DataFrame:
    """Compute partial aggregates per ``BLOCK_KEY``. Unlike distinct counts, these are mergeable."""
    return clicks.groupBy(*ENROLMENT_KEY, _site_block()).agg(
        *_block_totals(F.lit(True))
    )


def site_blocks_and_scores(clicks: DataFrame, submissions: DataFrame) -> DataFrame:
    """Aggregate both logs at once. Submissions need their course key and get a null block."""
    events = clicks.unionByName(submissions, allowMissingColumns=True)
    aggs = [*_block_totals(F.isnull("id_assessment")), *score_totals()]
    return events.groupBy(*ENROLMENT_KEY, _site_block()).agg(*aggs)


def merge_site_blocks(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge the ``site_blocks`` aggregates of two parts of the log."""
    merge_funcs = {"clicks": F.sum, "records": F.sum, "visited": F.bit_or}
    grouped = existing.unionByName(incoming).groupBy(BLOCK_KEY)
    return grouped.agg(
        *(merge(name).alias(name) for name, merge in merge_funcs.items())
    )


def activity_from_blocks(blocks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Roll up ``site_blocks`` aggregates to activity per enrolment."""
    return blocks.groupBy(ENROLMENT_KEY).agg(*_totals_from_blocks(), *extra_aggs)


def approx_activity_per_enrolment(clicks: DataFrame) -> DataFrame:
    """Compute exact totals and approximate site counts: one shuffle, fixed state per enrolment."""
    site_count = F.approx_count_distinct("id_site", SITE_ESTIMATE_ERROR).alias(
        "sites_estimate"
    )
    return clicks.groupBy(ENROLMENT_KEY).agg(*click_totals(), site_count)


def activity_until(clicks: DataFrame, cutoff_days: Sequence[int]) -> DataFrame:
    """Compute cumulative activity per enrolment and ``cutoff_day`` in one pass over the log."""
    day = F.col("date_interaction")

    def aggregate_until(cutoff: int) -> Column:
        return F.struct(
            F.lit(cutoff).alias("cutoff_day"), *_block_totals(day <= cutoff)
        )

    return (
        clicks.filter(day <= max(cutoff_days))
        .groupBy(*ENROLMENT_KEY, _site_block())
        .agg(F.array(*map(aggregate_until, cutoff_days)).alias("until"))
        .select(*ENROLMENT_KEY, F.inline("until"))
        .filter(F.col("records") > 0)
        .groupBy(*ENROLMENT_KEY, "cutoff_day")
        .agg(*_totals_from_blocks())
    )


def activity_per_course_day(clicks: DataFrame) -> DataFrame:
    """Count clicks, records and distinct students per course and day."""
    student_count = F.count_distinct("id_student").alias("n_students")
    return clicks.groupBy(*COURSE_KEY, "date_interaction").agg(
        *click_totals(), student_count
    )


def activity_per_outcome_and_type(
    clicks: DataFrame, sites: DataFrame, enrolments: DataFrame
) -> DataFrame:
    """Aggregate the activity of ``enrolments`` by outcome and site activity type.

    Keys rarely repeat within an input partition, so map-side aggregation would hold nearly all
    records in memory. They are instead repartitioned by enrolment, with the partition count scaled
    to the record count, and that one shuffle serves both the aggregation and the join. Only hot
    keys, which would skew their partitions, are pre-aggregated before repartitioning.
    """
    n_records, top_students = _profile_student_skew(clicks)
    n_partitions = max(
        int(clicks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        min(math.ceil(n_records / RECORDS_PER_SMALL_TASK), UNBUFFERED_TASKS),
        math.ceil(n_records / RECORDS_PER_TASK),
    )
    threshold = HOT_KEY_TASK_FRACTION * n_records / n_partitions
    is_hot_key = F.col("id_student").isin(
        [key for key, n in top_students.items() if n > threshold]
    )
    numbered_sites = _with_site_number(sites)
    activity_key = [*ENROLMENT_KEY, "activity_type"]

    def repartition_by_enrolment(df: DataFrame) -> DataFrame:
        return df.repartition(n_partitions, *ENROLMENT_KEY)

    def aggregate_blocks(df: DataFrame) -> DataFrame:
        return (
            df.join(numbered_sites, "id_site", "left")
            .withColumn("id_site", F.coalesce("site_number", "id_site"))
            .groupBy(*activity_key, _site_block())
            .agg(*_block_totals(F.lit(True)))
        )

    # The shuffle compresses better when columns that rarely change between records come first.
    records = clicks.select(*COURSE_KEY, "id_student", "sum_click", "id_site")
    blocks = (
        aggregate_blocks(repartition_by_enrolment(records.filter(~is_hot_key)))
        .unionByName(
            repartition_by_enrolment(aggregate_blocks(records.filter(is_hot_key)))
        )
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(activity_key).orderBy("site_block")),
        )
    )
    # Duplicate enrolments all contribute clicks and records, but only the first counts as a user.
    outcome_window = Window.partitionBy(ENROLMENT_KEY).orderBy("final_result")
    outcomes = repartition_by_enrolment(
        enrolments.select(*ENROLMENT_KEY, "final_result")
    ).withColumn(
        "first_copy",
        F.row_number().over(outcome_window) == F.rank().over(outcome_window),
    )
    return (
        blocks.join(outcomes, ENROLMENT_KEY)
        .groupBy("final_result", "activity_type", "site_block")
        .agg(
            F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"),
            F.sum("records").alias("records"),
            F.bit_or("visited").alias("visited"),
            F.count_if((F.col("place") == 1) & F.col("first_copy")).alias("users"),
        )
        .groupBy("final_result", "activity_type")
        .agg(*_totals_from_blocks(), F.sum("users").alias("n_enrolments"))
    )


def activity_per_student(cohort_clicks: DataFrame) -> DataFrame:
    """Count clicks, non-null click records and distinct sites per second-cohort student."""
    return (
        cohort_clicks.filter(F.col("guid_student_id").isNotNull())
        .groupBy("guid_student_id")
        .agg(
            F.coalesce(F.sum("sum_clics"), F.lit(0)).alias("vle_total_clics"),
            F.count("sum_clics").alias("vle_sesiones"),
            F.count_distinct("guid_site_id").alias("vle_sitios"),
        )
    )


def with_course(submissions: DataFrame, assessments: DataFrame) -> DataFrame:
    """Add the course key to submissions, dropping those with no matching assessment.

    There is no join hint: Spark broadcasts the assessments automatically if they are small enough.
    """
    return submissions.join(
        assessments.select("id_assessment", *COURSE_KEY), "id_assessment"
    )


def scores_per_enrolment(submissions: DataFrame, assessments: DataFrame) -> DataFrame:
    """Compute the unweighted mean score, submission count and banked count per enrolment key."""
    return (
        with_course(submissions, assessments)
        .groupBy(ENROLMENT_KEY)
        .agg(*score_totals())
    )


def score_totals() -> list[Column]:
    """Return aggregate expressions for submissions to known assessments."""
    return [
        F.avg(finite_or_null(F.col("score"))).alias("score_medio"),
        F.count("id_assessment").alias("n_evaluaciones"),
        F.sum("is_banked").alias("n_banked"),
    ]


def score_sums(submissions: DataFrame, assessments: DataFrame) -> DataFrame:
    """Compute mergeable partial aggregates per ``SCORE_SUM_KEY``.

    Unmatched submissions are kept under their assessment id, as the assessment may arrive late.
    """
    courses = assessments.select(
        "id_assessment", *COURSE_KEY, F.lit(True).alias("known")
    )
    score = finite_or_null(F.col("score"))
    return (
        submissions.filter(F.isnotnull("id_assessment"))
        .join(courses, "id_assessment", "left")
        .withColumn(
            "awaited_assessment", F.when(F.isnull("known"), F.col("id_assessment"))
        )
        .groupBy(SCORE_SUM_KEY)
        .agg(
            F.sum(score).alias("points"),
            F.count(score).alias("n_scores"),
            *score_totals()[1:],
        )
    )


def merge_score_sums(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge the ``score_sums`` aggregates of two sets of submissions."""
    aggs = (F.sum(name).alias(name) for name in incoming.drop(*SCORE_SUM_KEY).columns)
    return existing.unionByName(incoming).groupBy(SCORE_SUM_KEY).agg(*aggs)


def scores_from_sums(sums: DataFrame, assessments: DataFrame) -> DataFrame:
    """Roll up ``score_sums`` aggregates to the same result as ``scores_per_enrolment``."""
    pending = sums.drop(*COURSE_KEY).withColumn(
        "id_assessment", F.col("awaited_assessment")
    )
    return (
        sums.filter(F.isnull("awaited_assessment"))
        .unionByName(with_course(pending, assessments).drop("id_assessment"))
        .groupBy(ENROLMENT_KEY)
        .agg(
            F.try_divide(F.sum("points"), F.sum("n_scores")).alias("score_medio"),
            *(F.sum(name).alias(name) for name in SCORE_COLUMNS[1:]),
        )
    )


def _profile_student_skew(clicks: DataFrame) -> tuple[int, dict[int, int]]:
    """Return the total record count and approximate counts for the most frequent students."""
    sketch_args = [F.lit(MAX_TRACKED_STUDENTS)] * 2
    top_k = F.call_function("approx_top_k", F.col("id_student"), *sketch_args)
    n_records, top_students = clicks.agg(F.count("*"), top_k).first()
    return n_records, {student: n for student, n in top_students if student is not None}


def _with_site_number(sites: DataFrame) -> DataFrame:
    """Add a dense ``site_number`` per activity type, which spans fewer blocks than the raw ids.

    Sites without a type get null and are counted by id, together with unknown sites.
    """
    rank = F.dense_rank().over(Window.partitionBy("activity_type").orderBy("id_site"))
    site_number = F.when(F.isnotnull("activity_type"), rank)
    return sites.select("id_site", "activity_type", site_number.alias("site_number"))


def _site_block() -> Column:
    return F.shiftright("id_site", 6).alias("site_block")


def _site_bit() -> Column:
    bit_offset = F.col("id_site").bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)


def _block_totals(condition: Column) -> list[Column]:
    """Return aggregate expressions over a block's records that match ``condition``."""
    return [
        F.sum(F.when(condition, F.col("sum_click"))).alias("clicks"),
        F.count_if(condition).alias("records"),
        F.bit_or(F.when(condition, _site_bit())).alias("visited"),
    ]


def _totals_from_blocks() -> list[Column]:
    return [
        F.sum("clicks").alias("vle_total_clics"),
        F.sum("records").alias("vle_interacciones"),
        F.coalesce(F.sum(F.bit_count("visited")), F.lit(0)).alias("vle_sitios"),
    ]
