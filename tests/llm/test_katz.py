import math
import random

import numpy as np
import pytest
from tallywing.llm.katz import fit_and_score, good_turing_discounts
from tallywing.llm.key_totals import distinct_keys

START = "<s >"
END = "</s >"
UNKNOWN = "<unknown >"


def test_keys_differing_only_in_low_bits_do_not_collide():
    keys = np.array([2**64 - 1, 5, 2**63, 4, 5, 2**64 - 2, 0], np.uint64)
    assert [array.tolist() for array in distinct_keys(keys)] == [
        sorted(set(keys.tolist())),
        [5, 2, 3, 1, 2, 4, 0],
    ]


def test_good_turing_discounted_mass_equals_singleton_count():
    counts_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 36}
    discounts = good_turing_discounts(counts_of_counts)
    assert (
        discounts[1] == pytest.approx((0.6 - 0.216) / (1 - 0.216)) and discounts[6] == 1
    )
    assert sum(
        (1 - discounts[r]) * r * n for r, n in counts_of_counts.items()
    ) == pytest.approx(1000)


@pytest.mark.parametrize("times_seen", [{}, {1: 5}, {2: 9}, {1: 1, 2: 50, 3: 50, 4: 1}])
def test_discounts_are_valid_for_degenerate_counts_of_counts(times_seen):
    assert all(0 < discount <= 1 for discount in good_turing_discounts(times_seen))
