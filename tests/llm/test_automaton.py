import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm.automaton import UNKNOWN_SYMBOL, build_automaton
from formcast.llm.words import lengths_to_offsets

PATTERNS = st.lists(
    st.lists(st.sampled_from([0, 1, 70_000]), min_size=1, max_size=6), max_size=8
)
TEXTS = st.lists(st.sampled_from([0, 0, 1, 1, 70_000, 5, UNKNOWN_SYMBOL]), max_size=40)


def make_automaton(patterns):
    lengths = np.array([len(pattern) for pattern in patterns], np.int64)
    return build_automaton(
        np.array(sum(patterns, []), np.int32), lengths_to_offsets(lengths)[:-1], lengths
    )


@settings(max_examples=300, deadline=None)
@given(PATTERNS, TEXTS, st.integers(1, 9))
def test_automaton_matches_brute_force_search(patterns, fragment, repeats):
    text = fragment * repeats
    automaton, states = make_automaton(patterns)
    expected = {
        (start, start + len(pattern), state)
        for pattern, state in zip(patterns, states.tolist(), strict=True)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }
    actual = automaton.matches(np.array(text, np.int32)).tolist()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_finds_pattern_spanning_multiple_lanes():
    pattern = list(range(300))
    automaton, (state,) = make_automaton([pattern])
    text = np.array([*pattern[:-1], *pattern, *pattern[1:]], np.int32)
    assert automaton.matches(text).tolist() == [[299, 599, state]]
