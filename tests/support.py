"""Helpers for building test inputs and comparing results."""

import io
import math
from collections.abc import Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from cohortlens.domain import Settings
from cohortlens.schema import STORED_MODELS, Table

# Small models for integration tests. Tests of the models themselves use the default settings.
FAST_SETTINGS = Settings(
    forest_trees=5, forest_depth=4, boosting_stages=3, kmeans_starts=2
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "tinyint": pa.int8(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    STORED_MODELS.columns["features"]: pa.list_(
        pa.struct(
            dict.fromkeys(["source_column", "level"], pa.string())
            | dict.fromkeys(["mean", "std", "coefficient"], pa.float64())
        )
    ),
}


def to_arrow_table(table: Table, rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, tables: Mapping[Table, Sequence[tuple]]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(to_arrow_table(table, rows), data_dir / f"{table.name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def records(data) -> list[dict]:
    return data if isinstance(data, list) else [row.asDict() for row in data.collect()]


def collect_sorted(df) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, for comparison with the output of ``sort_rows``."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def assert_same_rows(actual, expected) -> None:
    """Assert that columns, types and values match, ignoring row order and float rounding."""
    actual, expected = records(actual), records(expected)
    assert len(actual) == len(expected)
    approx_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float | list)
    }

    def sort_key(row: dict):
        exact_values = [
            repr(value) for name, value in row.items() if name not in approx_columns
        ]
        return exact_values, [
            f"{value + 0.0:.6g}" for value in row.values() if isinstance(value, float)
        ]

    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(left) == list(right)
        assert all(_is_close(left[name], right[name]) for name in left), (left, right)


def _is_close(left, right) -> bool:
    if type(left) is not type(right):
        return False
    if isinstance(left, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


@contextmanager
def session_settings(spark, settings: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def brute_force_silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's exact silhouette coefficient from pairwise distances."""
    scores = np.zeros(len(points))
    for i, (point, label) in enumerate(zip(points, labels)):
        distances, same_cluster = (
            np.linalg.norm(points - point, axis=1),
            labels == label,
        )
        if same_cluster.sum() > 1:
            a = distances[same_cluster].sum() / (same_cluster.sum() - 1)
            b = min(
                distances[labels == other].mean() for other in set(labels) - {label}
            )
            scores[i] = (b - a) / (max(a, b) or 1)
    return scores


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]], shared_strings: bool = True
) -> bytes:
    """Build an XLSX file. None omits a cell; bytes are raw XML placed after the cell reference."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    strings = []

    def render_cell(cell_ref: str, value) -> str:
        if value is None:
            return ""
        if isinstance(value, bytes):
            return f'<c r="{cell_ref}" {value.decode()}'
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
        if not shared_strings:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text}</is></c>'
        strings.append(f"<si>{text}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(strings) - 1}</v></c>'

    def render_row(row_no: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + i)}{row_no}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    buffer = io.BytesIO()
    sheet_elements = []
    rels = []
    with ZipFile(buffer, "w") as archive:
        for n, (name, rows) in enumerate(sheets.items(), start=1):
            body = "".join(
                render_row(*numbered_row) for numbered_row in enumerate(rows, start=1)
            )
            part = f"worksheets/sheet{n}.xml"
            archive.writestr(
                f"xl/{part}",
                f'<worksheet xmlns="{main_ns}"><sheetData>{body}</sheetData></worksheet>',
            )
            sheet_elements.append(f'<sheet name="{name}" sheetId="{n}" r:id="r{n}"/>')
            rels.append(
                f'<Relationship Id="r{n}" Type="{rel_ns}/worksheet" Target="{part}"/>'
            )
        if shared_strings:
            archive.writestr(
                "xl/texts.xml", f'<sst xmlns="{main_ns}">{"".join(strings)}</sst>'
            )
            rel_type = f"{rel_ns}/sharedStrings"
            rels.append(
                f'<Relationship Id="s" Type="{rel_type}" Target="/xl/texts.xml"/>'
            )
        sheets_xml = f"<sheets>{''.join(sheet_elements)}</sheets>"
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{main_ns}" xmlns:r="{rel_ns}">{sheets_xml}</workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{''.join(rels)}</Relationships>",
        )
    return buffer.getvalue()


def fit_reference_logistic(
    features: np.ndarray, labels: np.ndarray, is_train: np.ndarray, binary: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Fit logistic regression to convergence, minimising log loss plus 0.5 * ||coefficients||^2.

    Returns the weights (intercept first) of each fitted class and the probabilities for all rows.
    """
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    x = design_matrix[is_train]
    targets = np.eye(labels.max() + 1)[labels[is_train]]
    penalty = np.diag(np.r_[0.0, np.ones(features.shape[1])])
    inv_hessian_bound = np.linalg.inv(x.T @ x / 2 + penalty)
    weights = np.zeros((targets.shape[1], x.shape[1]))
    trainable = slice(int(binary), None)

    def predict_proba(rows: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(rows @ weights.T)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    while (
        np.abs(
            gradient := ((predict_proba(x) - targets).T @ x + weights @ penalty)[
                trainable
            ]
        ).max()
        > 1e-6
    ):
        weights[trainable] -= gradient @ inv_hessian_bound
    return weights[trainable], predict_proba(design_matrix)
