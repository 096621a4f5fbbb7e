"""Fixtures for corpus table and tokenizer directories."""

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(tables_root):
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "Set TOKENIZER_DIR to the folder of tokenizer files."
    )


@pytest.fixture
def stored(tmp_path):
    """Provide a function that writes DataFrames as Parquet tables to a temporary directory and returns its path."""

    def write_tables(**tables) -> str:
        for name, df in tables.items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables
