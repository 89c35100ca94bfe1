"""Parse the second cohort's workbooks into typed rows and validate every file.

A zipped workbook is not splittable, so the file is the unit of work. The XLSX format limits each
sheet to about a million rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlens.functions.numeric import parse_number
from cohortlens.runtime import materialise, repartition_full_width
from cohortlens.schema import ASSESSMENT_SHEET, CLICK_SHEET, Table
from cohortlens.sources.xlsx import Workbook

SHEETS = (ASSESSMENT_SHEET, CLICK_SHEET)
SHEET_COLUMNS = {**ASSESSMENT_SHEET.columns, **CLICK_SHEET.columns}
ROW_KEY = ["file_name", "row_no"]
OK = "ok"

# A record is either a sheet row or, if ``sheet`` is null, a file's validation status.
_RECORD_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "verdict": pa.string(),
        "n_assess_rows": pa.int64(),
        "n_click_rows": pa.int64(),
        "assess_columns": pa.list_(pa.string()),
        "sheet": pa.string(),
        "row_no": pa.int32(),
        **dict.fromkeys(SHEET_COLUMNS, pa.string()),
    }
)


@dataclass(frozen=True)
class Workbooks:
    """The parsed contents of a set of workbooks. Only files with status 'ok' have data rows."""

    records: DataFrame

    @classmethod
    def read(cls, files: DataFrame) -> "Workbooks":
        """Parse each of ``files`` (``file_name``, ``content``) once, on the executors."""
        repartitioned = repartition_full_width(
            files.select("file_name", "content"), "file_name"
        )
        return cls(
            materialise(
                repartitioned.mapInArrow(_read_files, from_arrow_schema(_RECORD_SCHEMA))
            )
        )

    def report(self) -> DataFrame:
        """Return each file's status and, for valid files, the row counts of both sheets."""
        return self.records.where(F.isnull("sheet")).select(
            "file_name",
            F.col("verdict").alias("status"),
            "n_assess_rows",
            "n_click_rows",
        )

    def rows(self) -> DataFrame:
        """Return the typed rows of both sheets with their file, sheet and row number."""
        typed_columns = (
            _parse_numeric_cell(name, data_type).alias(name)
            for name, data_type in SHEET_COLUMNS.items()
        )
        rows = self.records.where(F.isnotnull("sheet"))
        return rows.select("file_name", "sheet", "row_no", *typed_columns)

    def sheet(self, sheet: Table) -> DataFrame:
        """Return the typed rows of one sheet with their file and row number."""
        return (
            self.rows()
            .where(F.col("sheet") == sheet.name)
            .select(*ROW_KEY, *sheet.columns)
        )

    def absent_columns(self) -> list[str]:
        """List the optional assessment columns that are missing from every valid workbook."""
        present_columns = (
            self.records.select(F.explode("assess_columns")).distinct().collect()
        )
        return [
            name for name in ASSESSMENT_SHEET.optional if (name,) not in present_columns
        ]


def _parse_numeric_cell(name: str, data_type: str) -> Column:
    if data_type == "string":
        return F.col(name)
    return parse_number(
        F.regexp_replace(name, r"\A(-?[0-9]++)\.0++\z", "$1"), data_type
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            try:
                records = pa.RecordBatch.from_pylist(
                    _read_file(file_name, content.as_py()), _RECORD_SCHEMA
                )
            except MemoryError:
                raise
            except Exception:
                # A corrupt file can raise almost any exception from the zip, zlib or XML layers.
                error_record = {"file_name": file_name, "verdict": "unreadable"}
                records = pa.RecordBatch.from_pylist([error_record], _RECORD_SCHEMA)
            yield records


def _read_file(file_name: str, content: bytes) -> list[dict]:
    workbook = Workbook(content)
    if any(sheet.name not in workbook.sheets for sheet in SHEETS):
        return [{"file_name": file_name, "verdict": "missing_sheet"}]
    assess_columns, assessments = _read_sheet(file_name, workbook, ASSESSMENT_SHEET)
    click_columns, clicks = _read_sheet(file_name, workbook, CLICK_SHEET)
    if (
        set(ASSESSMENT_SHEET.required) - assess_columns
        or set(CLICK_SHEET.required) - click_columns
    ):
        return [{"file_name": file_name, "verdict": "missing_column"}]
    status_record = {
        "file_name": file_name,
        "verdict": OK,
        "n_assess_rows": len(assessments),
        "n_click_rows": len(clicks),
        "assess_columns": sorted(assess_columns),
    }
    return [status_record, *assessments, *clicks]


def _read_sheet(
    file_name: str, workbook: Workbook, sheet: Table
) -> tuple[set[str], list[dict]]:
    """Return the declared columns found in the header (row 1) and the data rows.

    If a column name is duplicated, the leftmost column is used.
    """
    positions, records = {}, []
    for row_no, cells in workbook.rows(sheet.name):
        if row_no == 1:
            reversed_header = sorted(cells.items(), reverse=True)
            positions = {
                text: position
                for position, text in reversed_header
                if text in sheet.columns
            }
        else:
            values = {
                column: cells.get(position) for column, position in positions.items()
            }
            records.append(
                {
                    "file_name": file_name,
                    "sheet": sheet.name,
                    "row_no": row_no,
                    **values,
                }
            )
    return set(positions), records
