import numpy as np
import pyarrow.compute as pc

from tillstar.llm.batches import map_texts, spans


def test_spans_cover_each_row_once_and_split_after_oversized_row():
    assert list(spans(np.array([4, 4, 4, 0, 100, 1, 1]), budget=10)) == [
        (0, 3),
        (3, 5),
        (5, 7),
    ]
    assert list(spans(np.array([], int), budget=10)) == []


def test_map_texts_converts_nulls_and_invalid_utf8_to_valid_strings(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    df = spark.sql("VALUES (string(X'61FF62')), (NULL) AS t (text)")
    assert [
        text
        for (text,) in df.select(map_texts("text", pc.utf8_upper, "string")).collect()
    ] == ["A\ufffdB", ""]
