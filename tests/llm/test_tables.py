"""Steps that are stored between two operators."""

from __future__ import annotations

import pyarrow as pa

from shelfline.llm.tables import stored


def test_python_functions_of_a_stored_step_get_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes]), pa.array([batch.num_rows])], ["size", "rows"])

    texts = spark.range(0, 6000, 1, 1).selectExpr("repeat('x', 2000) AS text")
    got = stored(texts.mapInArrow(sizes, "size long, rows long"), "sizes").collect()
    assert sum(r["rows"] for r in got) == 6000
    assert max(r["size"] for r in got) < 5 << 20
