import numpy as np
import pandas as pd
import pyarrow as pa

from statloom.operators.clustering import components, index
from tests.support import rows


def test_contracts_edges_before_reading_entire_partition():
    batches = (
        pd.DataFrame({"node": [node], "root": [node + 1]}) for node in range(100)
    )
    first_chunk = next(components._contract_in_chunks(0, 10, batches))
    assert (
        sorted(first_chunk.node) == list(range(11))
        and first_chunk.root.nunique() == 1
        and len(list(batches)) == 90
    )


def test_chains_spanning_many_chunks_stay_connected(spark, monkeypatch):
    monkeypatch.setattr(components, "PIECE_EDGES", 1)
    components_df = components.connected_components(
        spark.range(60_000).selectExpr("id", "id + 3")
    )
    assert rows(components_df.groupBy("component").count()) == [
        (0, 20_001),
        (1, 20_001),
        (2, 20_001),
    ]
