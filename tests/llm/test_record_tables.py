import numpy as np
import pyarrow as pa
import pytest

from lumenfold.llm.arrays import lengths_to_offsets, build_records
from lumenfold.llm.record_tables import COUNT, pack_records, unpack_records


@pytest.mark.parametrize("largest", [1, 300, 2**63])
@pytest.mark.parametrize(
    "sizes", [[0], [3, 0, 5], [1_000], [0, 64, 1, 5_001, 2, 129, 0]]
)
def test_compressed_and_uncompressed_blocks_round_trip(sizes, largest):
    records = build_records(
        COUNT, *np.random.default_rng(0).integers(largest, size=(2, sum(sizes)))
    )
    blocks = pa.table(
        list(pack_records(records, lengths_to_offsets(sizes))),
        names=["count", "records"],
    )
    assert np.array_equal(unpack_records(blocks, COUNT), records)
    assert np.array_equal(unpack_records(blocks[1:], COUNT), records[sizes[0] :])
