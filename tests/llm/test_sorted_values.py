"""Places of hashes and byte strings among the different ones, found by plain sorts."""

from __future__ import annotations

import numpy as np
import pytest

from salesmart.llm.byte_model import _counted_strings, byte_strings
from salesmart.llm.chunks import ranked


@pytest.mark.parametrize("top", [3, 2**20, 2**32 + 5, 2**56, 2**64 - 1])
@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_places_rebuild_the_values(top, size):
    draw = np.random.default_rng(size)
    values = draw.integers(0, top, size, np.uint64, endpoint=True)
    values = np.concatenate([values, values[: size // 2], values >> np.uint64(32) << np.uint64(32)])
    different, places = ranked(values)
    assert different.tolist() == sorted(set(values.tolist()))
    assert (different[places] == values).all()


def test_strings_are_counted_in_learned_texts_only():
    texts = [b"ab ab\n", b"\n", b"xab\n", b"ab ab\n"]
    padded = [b"\n" * 6 + text for text in texts]
    strings = [[int.from_bytes(text[i : i + 7]) for i in range(len(text) - 6)] for text in padded]
    assert byte_strings(texts, 6).tolist() == sum(strings, [])
    grams, counts = _counted_strings(texts, np.array([True, True, False, True]))
    learned = strings[0] + strings[1] + strings[3]
    assert dict(zip(grams.tolist(), counts.tolist(), strict=True)) == {x: learned.count(x) for x in sum(strings, [])}
    assert grams.tolist() == sorted(grams.tolist())
