"""Jobs that write a depth-corrected or sampled version of the zones table."""

from pyspark.sql import DataFrame

from spanlens.analysis import estimates, integrity
from spanlens.sinks.store import Replace, Store
from spanlens.workspace import materialise, temporary_stages


@temporary_stages()
def repair_depths(zones: DataFrame, output: str) -> Store:
    """Write all ``zones`` with depths recomputed from their intervals, along with a ``corrections`` table."""
    corrections = materialise(integrity.compute_depth_corrections(zones))
    corrected_zones = integrity.with_corrected_depths(zones, corrections)
    store = Store(zones.sparkSession, output)
    store.commit(
        {"zones": Replace(corrected_zones), "corrections": Replace(corrections)}
    )
    return store


def write_sample(
    zones: DataFrame, texts: DataFrame, output: str, rate: float = 0.1, seed: int = 0
) -> Store:
    """Write a deterministic sample of the named zones, unchanged, to the ``zones`` table."""
    store = Store(zones.sparkSession, output)
    store.commit({"zones": Replace(estimates.sample_zones(zones, texts, rate, seed))})
    return store
