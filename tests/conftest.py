"""Shared fixtures: one local Spark session and the folder of sample tables.

The sample folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import shutil

import pytest

from actigrid.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="actigrid-tests", conf={"spark.sql.shuffle.partitions": "4"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture()
def study(tmp_path, small):
    """A study folder with the sample codebooks; tests add the tables they build."""
    for name in ("activity_codebook", "posture_codebook"):
        shutil.copy(os.path.join(small, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return tmp_path


def write_table(spark, folder, name, rows, schema):
    """Write made-up rows as table ``name`` of a study folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))
