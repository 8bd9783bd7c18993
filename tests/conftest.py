import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from spanlens.operators.skew import HOT_GROUP_ROWS
from spanlens.session import local_session
from tests import awkward


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session(cores=4, memory="6g", settings={"spark.log.level": "ERROR"})


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to the smallest dataset, extended with edge-case captures, files and cells."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_edge_case_tables(data_root / "sf0.001", folder)
    return str(folder)


@pytest.fixture(scope="session")
def fleet_dir(data_root: Path) -> str:
    """Path to a dataset with enough captures for statistical estimation and model training."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def named_zones(fleet_dir: str) -> pd.DataFrame:
    """Zones in ``fleet_dir`` with a non-null ``name``, along with their duration ``tsc`` and capture columns."""
    zones, texts, captures = (
        pd.read_parquet(f"{fleet_dir}/{table}.parquet", dtype_backend="numpy_nullable")
        for table in ("zones", "expanded_texts", "captures")
    )
    names = texts.dropna().rename(columns={"id": "fullname_id", "content": "name"})
    return (
        zones.assign(tsc=zones.end_tsc - zones.start_tsc)
        .merge(names)
        .merge(captures, how="left")
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_hot_groups(configure: Callable[[dict[str, object]], None]) -> None:
    """Lower the hot-group threshold so that even tiny tables exercise the skew-handling path."""
    configure({HOT_GROUP_ROWS: 5})
