"""The per-task request pair counter: totals do not depend on its memory cap or chunking."""

from __future__ import annotations

from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd

from courtside.operators.requests import _pair_counter


def _brute(sets, weights):
    out = Counter()
    for s, w in zip(sets, weights):
        for a, b in combinations_with_replacement(sorted(s), 2):
            out[(a, b)] += w
    return out


def _run(counter, pdf):
    total = Counter()
    for out in counter(iter([pdf.iloc[:300], pdf.iloc[300:]])):
        for a, b, n in out.itertuples(index=False):
            total[(a, b)] += n
    return total


def test_pair_counts_match_brute_force_with_and_without_cap():
    rng = np.random.default_rng(11)
    sets = [np.sort(rng.choice(np.arange(100, 160), size=rng.integers(1, 12), replace=False)) for _ in range(700)]
    weights = rng.integers(1, 5, size=len(sets))
    pdf = pd.DataFrame({"requests": sets, "weight": weights})
    expected = _brute([s.tolist() for s in sets], weights.tolist())
    assert _run(_pair_counter(), pdf) == expected
    assert _run(_pair_counter(limit=15), pdf) == expected
