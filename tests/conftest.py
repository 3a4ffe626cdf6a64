import os
from pathlib import Path

import numpy as np
import pytest

from lumenfold.session import build_session
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import read_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.crossJoin.enabled": "false",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def make_input(tmp_path_factory):
    """Return a factory that writes tables, given as lists of rows, to a new input directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("input"), tables)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def sample_pixels(spark, data_dir, tmp_path_factory):
    """Return a getter for the RGB pixels of non-truncated sample images by name, decoded by Spark's image source."""
    image_dir = tmp_path_factory.mktemp("pictures")
    files = read_table(data_dir, "image_files")
    for i, file in enumerate(files):
        data = file["file_bytes"]
        if data.startswith(b"BM") or data.endswith((b"\xff\xd9", b"IEND\xaeB`\x82")):
            (image_dir / str(i)).write_bytes(data)
    decoded = []
    for (image,) in (
        spark.read.format("image").load(str(image_dir), dropInvalid=True).collect()
    ):
        raw_pixels = (
            np.frombuffer(image.data, np.uint8)
            .reshape(image.height, image.width, -1)
            .astype(int)
        )
        decoded.append(
            (
                files[int(Path(image.origin).name)],
                raw_pixels[..., [2, 1, 0] if image.nChannels > 1 else [0, 0, 0]],
            )
        )
    return lambda lossless=False: {
        file["file_name"]: pixels
        for file, pixels in decoded
        if not (lossless and file["file_bytes"][0] == 0xFF)
    }


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request) -> str:
    """Parametrize a test over the sample and edge-case input directories."""
    return request.getfixturevalue(request.param)
