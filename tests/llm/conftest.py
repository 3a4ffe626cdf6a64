import os
from pathlib import Path

import pytest

from lumenfold.sources.local import from_rows
from tests.support import read_table

# Extra input columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "id",
    "bucket",
    "component",
    "key",
    "words",
    "kept",
    "score",
    "length",
    "rows",
    "a.b",
)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_texts(small_dir) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_table(small_dir, "documents")}


@pytest.fixture(scope="session")
def make_table(spark):
    """Return a DataFrame factory that adds conflicting columns, plus exact and null-id copies of the first row."""

    def build_df(rows, schema: str):
        rows = list(rows)
        rows += [rows[0], (None, *rows[0][1:])] if rows else []
        extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
        return from_rows(
            spark,
            [(*row, *CONFLICTING_COLUMNS) for row in rows],
            f"{schema}, {extra_schema}",
        )

    return build_df


@pytest.fixture(scope="session")
def make_docs(make_table):
    return lambda texts: make_table(texts.items(), "doc_id bigint, text string")
