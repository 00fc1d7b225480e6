"""Suffix order against Python's own sorting, on small made-up texts."""

from __future__ import annotations

import numpy as np
import pytest

from tillstream.llm import suffix_sorting


@pytest.mark.parametrize("letters", [1, 2, 5, 250, 5000])
@pytest.mark.parametrize("memory", [1 << 27, 1000])
def test_order_equals_sorting(letters, memory, monkeypatch):
    monkeypatch.setattr(suffix_sorting, "MEMORY", memory)
    numbers = np.random.default_rng(letters)
    for size in (0, 1, 2, 3, 30, 700):
        part = numbers.integers(1, letters + 1, size)
        text = np.concatenate([part, part[: size // 2], part, [0]])
        found = [i for run in suffix_sorting.sorted_suffixes(text, letters) for i in run.tolist()]
        whole = text.tolist()
        assert found == sorted(range(len(whole) - 1), key=lambda i: whole[i:], reverse=True)
