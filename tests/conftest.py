"""Shared fixtures: one local Spark session and small raw tables built in memory.

The folder holding the sample tables (sf0.001, sf0.01, sf0.1) comes from the
TEST_DATA_DIR environment variable; tests that read it fail without it.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from stressorlens.session import build_session
from stressorlens.sources.raw import RAW_SCHEMAS, RawTables


def data_dir(scale: str) -> str:
    """Folder of one sample scale, e.g. ``data_dir("sf0.01")``."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]", 4,
        extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
               "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def ts(day: str) -> dt.datetime:
    """A UTC sample timestamp at 10:00 on ``day`` (yyyy-mm-dd)."""
    return dt.datetime.fromisoformat(day + "T10:00:00")


def frame(spark, table: str, rows: list[dict]):
    """A raw table from dicts; columns not given are NULL."""
    schema = RAW_SCHEMAS[table]
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def raw_tables(spark, **tables) -> RawTables:
    """Raw tables from lists of dicts; tables not given are empty."""
    frames = {name: frame(spark, name, rows) for name, rows in tables.items()}
    for name in RAW_SCHEMAS:
        frames.setdefault(name, spark.createDataFrame([], RAW_SCHEMAS[name]))
    return RawTables.from_frames(spark, frames)


CATALOGUE = [
    ("Chloride", "Conductivity", "Negative"),
    ("SpecificConductivity", "Conductivity", "Negative"),
    ("Sulfate", "Conductivity", "Negative"),
    ("Total Dissolved Solids", "Conductivity", "Negative"),
    ("AFDM_Algae", "Eutrophication", "Negative"),
    ("Chlorophyll a", "Eutrophication", "Negative"),
    ("Dissolved Oxygen", "Eutrophication", "Positive"),
    ("Nitrogen,Total", "Eutrophication", "Negative"),
    ("Phosphorus as P", "Eutrophication", "Negative"),
    ("Ev_FlowHab", "Habitat", "Positive"),
    ("H_AqHab", "Habitat", "Positive"),
    ("H_SubNat", "Habitat", "Positive"),
    ("PCT_SAFN", "Habitat", "Negative"),
    ("Temperature", "Temperature", "Negative"),
    ("XCMG", "Temperature", "Positive"),
]


def catalogue_rows() -> list[dict]:
    return [dict(analytename=a, module=m, direction=d) for a, m, d in CATALOGUE]
