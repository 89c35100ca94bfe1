"""Jobs that load delivered CSV files into typed tables or merge them into existing tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cleaning, rollups
from cohortlens.operators.combine import union_by_name
from cohortlens.operators.merging import UNCHANGED, detect_changes
from cohortlens.plans.enrolments import ANALYTIC_TABLE, store_analytic_table
from cohortlens.runtime import run_in_parallel, materialise, create_local_df
from cohortlens.schema import (
    ANALYTIC_SOURCES,
    ASSESSMENTS,
    CLICKS,
    COURSE_KEY,
    CSV_FILES,
    DATABASE_TABLES,
    ENROLMENT_KEY,
    ENROLMENTS,
    REGISTRATIONS,
    SUBMISSIONS,
    Table,
)
from cohortlens.sinks.batches import BatchedTable
from cohortlens.sinks.folder import OutputFolder
from cohortlens.sources import deliveries
from cohortlens.sources.inputs import Inputs, Source

QUARANTINE = "quarantine"


def csv_header_check(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each delivered file's header against its table schema before loading."""
    return deliveries.check_headers(
        Inputs(spark, source).read(CSV_FILES), DATABASE_TABLES
    )


def csv_rejected_lines(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid and duplicate CSV lines with their rejection reasons."""
    out = OutputFolder.open(spark, out_dir, "csv_rejected_lines")
    lines = deliveries.parse_lines(
        Inputs(spark, source).read(CSV_FILES), DATABASE_TABLES
    )
    return out.store(
        QUARANTINE,
        deliveries.rejected_and_duplicate_lines(materialise(lines), DATABASE_TABLES),
    )


def csv_database_load(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load delivered files into the seven typed tables and return reconciliation counts.

    ``out_dir`` can then be used as the source for other jobs. Loaded and quarantined row
    counts are computed from the written output.
    """
    out = OutputFolder.open(spark, out_dir, "csv_database_load")
    files = deliveries.filter_by_tables(
        Inputs(spark, source).read(CSV_FILES), DATABASE_TABLES
    )
    parsed = deliveries.parse_lines(files, DATABASE_TABLES)
    lines = out.store("parsed_lines", parsed, partition_by=["table_name"])

    def load_table(table: Table) -> DataFrame:
        rows = out.store(
            f"{table.name}.parquet", deliveries.deduplicate_keep_first(lines, table)
        )
        return rows.select(
            F.lit(table.name).alias("table_name"), F.lit("n_loaded").alias("tally")
        )

    def quarantine_lines() -> DataFrame:
        quarantined = out.store(
            QUARANTINE, deliveries.rejected_and_duplicate_lines(lines, DATABASE_TABLES)
        )
        count_name = F.when(F.col("reason") == deliveries.DUPLICATE, "n_duplicates")
        return quarantined.select(
            "table_name", count_name.otherwise("n_rejected").alias("tally")
        )

    written = run_in_parallel(
        spark, [quarantine_lines, *(partial(load_table, t) for t in DATABASE_TABLES)]
    )
    all_tables = create_local_df(
        spark, [(t.name,) for t in DATABASE_TABLES], "table_name string"
    )
    received = [
        deliveries.file_names(files).select(
            "table_name", F.lit("n_files").alias("tally")
        ),
        lines.select("table_name", F.lit("n_lines").alias("tally")),
    ]
    count_names = ("n_files", "n_lines", "n_loaded", "n_rejected", "n_duplicates")
    return (
        union_by_name([all_tables, *received, *written])
        .groupBy("table_name")
        .agg(*(F.count_if(F.col("tally") == name).alias(name) for name in count_names))
    )


def enrolment_upsert(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest delivered row per key into a stored copy of the enrolment table.

    The first run creates the copy. Each run writes only inserted and updated rows, and returns
    the full table with the ``action`` taken on each row.
    """
    inputs = Inputs(spark, source)
    out = OutputFolder.open(spark, out_dir, "enrolment_upsert")
    target, lines = run_in_parallel(
        spark,
        [
            lambda: _get_or_create_copy(inputs, out, ENROLMENTS),
            lambda: materialise(
                deliveries.parse_lines(inputs.read(CSV_FILES), [ENROLMENTS])
            ),
        ],
    )
    out.store(QUARANTINE, deliveries.rejected_lines(lines))
    incoming = deliveries.latest_rows(lines, ENROLMENTS)
    changes = materialise(detect_changes(incoming, target.read(), ENROLMENT_KEY))
    if not changes.isEmpty():
        target.write(target.last_batch() + 1, changes.drop("action"))
    actions = changes.select(*ENROLMENT_KEY, "action")
    return cleaning.join_on_enrolment_key(target.read(), actions).fillna(
        {"action": UNCHANGED}
    )


def delivery_analytic_refresh(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Merge newly delivered files into stored copies of the sources and refresh the analytic table.

    Each run processes the files not yet recorded in the commit log as one numbered batch. The log
    is written last, so an interrupted run is retried with the same batch ID and overwrites its
    partial output. No file is applied twice. Click and submission totals are maintained
    incrementally, so later batches read only their new rows.
    """
    inputs = Inputs(spark, source)
    out = OutputFolder.open(spark, out_dir, "delivery_analytic_refresh")
    commit_log = BatchedTable(out.child("applied_files"))
    batch_id = (commit_log.last_batch() or 0) + 1

    files = deliveries.filter_by_tables(inputs.read(CSV_FILES), ANALYTIC_SOURCES)
    file_names = deliveries.file_names(files).select("file_name")
    if batch_id > 1:
        file_names = materialise(
            file_names.join(commit_log.read(), "file_name", "anti")
        )
        if file_names.isEmpty():
            return out.load(ANALYTIC_TABLE)
        files = files.join(file_names, "file_name", "semi")
    parsed = deliveries.parse_lines(files, ANALYTIC_SOURCES)
    lines, *copies = run_in_parallel(
        spark,
        [
            partial(out.store, "parsed_lines", parsed, partition_by=["table_name"]),
            *(
                partial(_get_or_create_copy, inputs, out, table)
                for table in ANALYTIC_SOURCES
            ),
        ],
    )
    targets = dict(zip(ANALYTIC_SOURCES, copies))
    incoming = {table: deliveries.latest_rows(lines, table) for table in targets}
    writes = [
        partial(targets[table].write, batch_id, rows)
        for table, rows in incoming.items()
    ]
    quarantine = BatchedTable(out.child(QUARANTINE))
    rejected = deliveries.rejected_lines(lines)
    run_in_parallel(spark, [*writes, partial(quarantine.write, batch_id, rejected)])

    joined = cleaning.join_on_enrolment_key(
        cleaning.clean_enrolments(targets[ENROLMENTS].read()),
        targets[REGISTRATIONS].read(),
        _refresh_activity(out, batch_id, targets[CLICKS]),
        _refresh_scores(out, batch_id, targets[SUBMISSIONS], targets[ASSESSMENTS]),
    )
    table = store_analytic_table(joined, out)
    commit_log.write(batch_id, file_names)
    return table


def _get_or_create_copy(
    inputs: Inputs, out: OutputFolder, table: Table
) -> BatchedTable:
    """Return the copy of ``table`` in ``out``, creating it as batch 0 on first use."""
    return BatchedTable.starting_with(
        out.child(table.name), partial(inputs.read, table), table.key
    )


def _refresh_activity(
    out: OutputFolder, batch_id: int, clicks: BatchedTable
) -> DataFrame:
    totals = BatchedTable(out.child("site_blocks"))
    if totals.has(batch_id - 1):
        batch_totals = rollups.site_blocks(clicks.written(batch_id))
        totals.write(
            batch_id,
            rollups.merge_site_blocks(totals.written(batch_id - 1), batch_totals),
        )
    else:
        totals.write(batch_id, rollups.site_blocks(clicks.read()))
    return rollups.activity_from_blocks(totals.written(batch_id))


def _refresh_scores(
    out: OutputFolder,
    batch_id: int,
    submissions: BatchedTable,
    assessments: BatchedTable,
) -> DataFrame:
    """Update score totals incrementally, rebuilding only if an assessment's course has changed."""
    totals = BatchedTable(out.child("score_sums"))
    current = assessments.read()
    key_cols = [*ASSESSMENTS.key, *COURSE_KEY]
    reassigned = (
        assessments.read(batch_id - 1)
        .select(key_cols)
        .subtract(current.select(key_cols))
    )
    if totals.has(batch_id - 1) and reassigned.isEmpty():
        batch_totals = rollups.score_sums(submissions.written(batch_id), current)
        totals.write(
            batch_id,
            rollups.merge_score_sums(totals.written(batch_id - 1), batch_totals),
        )
    else:
        totals.write(batch_id, rollups.score_sums(submissions.read(), current))
    return rollups.scores_from_sums(totals.written(batch_id), current)


JOBS = (
    csv_header_check,
    csv_rejected_lines,
    csv_database_load,
    enrolment_upsert,
    delivery_analytic_refresh,
)
