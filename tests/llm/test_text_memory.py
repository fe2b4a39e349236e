"""Results of many texts are packed as they come, not all held as Python objects."""

import pyarrow as pa

from curbscan.llm.texts import apply_to_texts


def test_few_results_are_held_at_a_time():
    held = most = 0

    class Result(dict):
        def __init__(self, size):
            nonlocal held, most
            super().__init__(size=size)
            held += 1
            most = max(most, held)

        def __del__(self):
            nonlocal held
            held -= 1

    texts = pa.array(["a" * (k % 7) for k in range(5000)])
    kind = pa.struct([("size", pa.int64())])
    assert apply_to_texts(lambda text: Result(len(text)), texts, kind).field(0).to_pylist() == [k % 7 for k in range(5000)]
    assert most <= 1001
    assert len(apply_to_texts(Result, texts[:0], kind)) == 0
