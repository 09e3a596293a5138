"""Test that hash factorization and caching stay correct under slot collisions."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from greenlane.llm.arrays import HashCache, factorize_hashes

# These hashes share most of their low bits, which forces slot collisions.
CLUSTERED_HASHES = st.lists(
    st.builds(lambda high, low: high << 40 | low, st.integers(-4, 4), st.integers(0, 2))
).map(lambda values: np.array(values, np.int64))


@settings(database=None, deadline=None)
@given(CLUSTERED_HASHES)
def test_factorize_assigns_one_group_per_distinct_hash(hashes):
    group_ids, unique_indices = factorize_hashes(hashes)
    assert sorted(hashes[unique_indices]) == sorted(set(hashes))
    assert (hashes[unique_indices][group_ids] == hashes).all()


@settings(database=None, deadline=None)
@given(CLUSTERED_HASHES, CLUSTERED_HASHES)
def test_cache_hits_are_correct_despite_evictions(stored_keys, lookup_keys):
    cache = HashCache(bits=2)
    cache.remember(stored_keys, stored_keys + 0.5)
    values, miss_indices = cache.recall(lookup_keys)
    assert (
        np.delete(values, miss_indices) == np.delete(lookup_keys, miss_indices) + 0.5
    ).all()
    assert len(set(np.delete(stored_keys, cache.recall(stored_keys)[1]))) == len(
        set(stored_keys & 3)
    )
