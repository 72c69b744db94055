"""Reading what jobs return and write, and comparing results regardless of row order."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def to_pandas(frame: DataFrame, *index: str) -> pd.DataFrame:
    """A result as a pandas frame, indexed and sorted by the given columns."""
    table = frame.toArrow().to_pandas()
    return table.set_index(list(index)).sort_index() if index else table


def read_json(path: Path) -> dict:
    """A report that a job wrote."""
    return json.loads(path.read_text(encoding="utf-8"))


def read_csv(folder: Path) -> pd.DataFrame:
    """All rows of a folder of CSV files, each of which must have its own header."""
    return pd.concat(
        [pd.read_csv(path, encoding="utf-8") for path in folder.glob("*.csv")],
        ignore_index=True,
    )


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Equal columns and rows; floating-point columns may differ by rounding, but null is never NaN."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    order = [
        (field.name, "ascending")
        for field in sorted(schema, key=lambda field: pa.types.is_floating(field.type))
    ]
    actual, expected = (
        table.cast(schema).sort_by(order) for table in (actual, expected)
    )
    for field in schema:
        found = actual[field.name]
        wanted = expected[field.name]
        assert found.is_null().equals(wanted.is_null()), f"nulls differ in {field.name}"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                found.to_numpy(),
                wanted.to_numpy(),
                tolerance,
                1e-11,
                err_msg=field.name,
            )
        else:
            assert found.equals(wanted), f"values differ in {field.name}"
