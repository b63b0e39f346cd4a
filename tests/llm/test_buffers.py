import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import buffers


@given(st.lists(st.none() | st.text("ab é\n\x00", max_size=40), min_size=1, max_size=8))
@settings(deadline=None)
def test_word_hashes_are_consistent_and_collision_free(texts):
    data, _ = buffers.flatten(pa.array(["skipped", *texts], pa.string())[1:])
    starts, ends = buffers.words(data)
    words = [word for text in texts for word in (text or "").encode().split()]
    assert [data[start:end].tobytes() for start, end in zip(starts, ends)] == words
    hashes = buffers.hash_spans(data, starts, ends).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


@given(st.lists(st.integers(0, 30), max_size=30))
def test_chunks_cover_all_rows_and_respect_size_threshold(sizes):
    slices = list(buffers.iter_chunk_slices(np.array(sizes, np.int64), 20))
    assert [size for chunk in slices for size in sizes[chunk]] == sizes
    assert all(sum(sizes[chunk][:-1]) < 20 for chunk in slices)


def test_empty_segments_sum_to_zero():
    assert buffers.sum_segments(
        np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])
    ).tolist() == [0, 3, 0, 3, 0]
    assert buffers.sum_segments(np.array([], bool), np.array([0, 0])).tolist() == [0]
