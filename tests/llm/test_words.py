import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tillflow.llm.arrays import pack, pack_runs, slice_by_size, unpack, unpack_run
from tillflow.llm.words import Words

TEXTS = st.lists(
    st.text(alphabet="abAB é1東.\n😀", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_words_and_hashes_map_one_to_one(texts):
    expected = [regex.findall(r"[\p{L}\p{N}]+", text.lower()) for text in texts]
    words = Words(texts)
    tokens = words.spelled(np.arange(len(words.starts)), 1)
    assert words.counts.tolist() == [len(text_tokens) for text_tokens in expected]
    assert tokens == sum(expected, [])
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingles_respect_text_boundaries_and_word_order(texts, shingle_size):
    words = Words(texts)
    starts, hashes = words.shingles(shingle_size)
    shingles = words.spelled(starts, shingle_size)
    assert len(starts) == sum(
        max(count - shingle_size + 1, 0) for count in words.counts
    )
    assert (words.owners[starts] == words.owners[starts + shingle_size - 1]).all()
    assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))
    assert (
        words.hash_of_runs(starts, np.full(len(starts), shingle_size)) == hashes
    ).all()


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.int64)), np.int64).tolist() == values


def test_only_single_element_slices_exceed_size_limit():
    assert list(slice_by_size(np.array([4, 5, 30, 1, 9, 1]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_pack_runs_preserves_full_int64_range():
    columns = np.array(
        [
            [0, 0, 0, 0],
            [255, 256, 1, 2**63 - 1],
            [-1, 1, -129, 0],
            [-(2**63), 2**63 - 1, 0, -1],
        ]
    )
    runs = [unpack_run(packed).tolist() for packed in pack_runs(columns, [0, 1])]
    assert runs == [columns[:, :1].tolist(), columns[:, 1:].tolist()]
