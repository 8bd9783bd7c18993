from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to the smallest corpus and its benchmark, both extended with edge-case texts."""
    folder = tmp_path_factory.mktemp("corpus")
    for name, id_column in (("documents", "doc_id"), ("benchmark", "item_id")):
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        extra_rows = [
            {id_column: 1000 + i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS * 2)
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture
def tiny_batches(configure) -> None:
    """Use tiny Arrow batches and disable partition coalescing, to test state across batch and partition boundaries."""
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
