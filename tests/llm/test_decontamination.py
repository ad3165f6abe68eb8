import math
import re

import pytest

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    sha256,
    fetch_sql_rows,
    read_table_rows,
)
from tests.support import create_df, sort_rows, collect_rows
from tillflow.llm import crosscheck, decontamination, queries
from tillflow.llm.decontamination import MatchConfig, drop_contaminated, find_overlaps

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def build_windows(items, window_size=10):
    windows = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window_size + 1, 1) if words else 0):
            windows.setdefault(words[start : start + window_size], set()).add(item_id)
    return windows


def brute_force_overlaps(rows, items):
    """Yield (doc_id, n_words, n_hit, item_ids) by checking every document n-gram against the benchmark windows."""
    windows = build_windows(items)
    sizes = {len(window) for window in windows}
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        spans = (
            (start, size) for size in sizes for start in range(len(words) - size + 1)
        )
        matches = [
            (start, size)
            for start, size in spans
            if words[start : start + size] in windows
        ]
        hit_positions = {
            position
            for start, size in matches
            for position in range(start, start + size)
        }
        item_ids = {
            str(item)
            for start, size in matches
            for item in windows[words[start : start + size]]
            if item is not None
        }
        yield doc_id, len(words), len(hit_positions), sorted(item_ids)


def benchmark(spark, items):
    return create_df(spark, items, "item_id long, text string")


def test_merges_overlapping_spans_and_ignores_nine_word_matches(spark):
    rows = [
        (
            1,
            f"So: {BENCHMARK_ITEM.upper().replace(' ', ', ')}! And {BENCHMARK_ITEM[4:-7]}",
        ),
        (2, BENCHMARK_ITEM[:44]),
    ]
    overlaps_df = find_overlaps(
        documents(spark, rows),
        benchmark(spark, [(10, BENCHMARK_ITEM), (9, BENCHMARK_ITEM)]),
    )
    assert collect_rows(overlaps_df) == [
        (1, 24, 22, [(1, 13), (14, 24)], ["10", "9"]),
        (2, 9, 0, [], []),
    ]


@pytest.mark.parametrize("bitmap_bits", [1 << 28, 64])
def test_edge_cases_and_short_items_match_brute_force_for_any_bitmap_size(
    spark, many_tasks, monkeypatch, bitmap_bits
):
    monkeypatch.setattr(decontamination, "_MAX_BITS", bitmap_bits)
    items = [
        (1, generate_text("long", 40)),
        (2, "BAKE"),
        (3, "ba be"),
        (4, "東京 😀 İß"),
        (5, None),
        (6, "..."),
        (None, BENCHMARK_ITEM),
    ]
    items += [
        (7, "a b a b a b a b a b"),
        (7, generate_text("repeated", 12)),
        (8, generate_text("one text", 4)),
        (9, "ünï cödé"),
    ]
    rows = [
        *make_edge_case_rows(),
        (1, BENCHMARK_ITEM),
        (2, "b a " * 5),
        (3, "a b " * 9),
        (4, BENCHMARK_ITEM[:20]),
        (5, BENCHMARK_ITEM[19:]),
    ]
    overlaps_df = find_overlaps(documents(spark, rows), benchmark(spark, items))
    assert collect_rows(
        overlaps_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == sort_rows(brute_force_overlaps(rows, items))


def test_partial_containment_matches_brute_force(spark):
    items = [
        (item_id, generate_text(f"item {item_id}", 12, ["a", "o"]))
        for item_id in range(30)
    ]
    rows = [(doc_id, generate_text(doc_id, 200, ["a", "o"])) for doc_id in range(12)]
    expected = []
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        starts = [
            start
            for start in range(len(words) - 7)
            for window in build_windows(items, 8)
            if sum(
                words[start + i : start + i + 2] == window[i : i + 2] for i in range(7)
            )
            >= math.ceil(0.5 * 7)
        ]
        expected.append(
            (
                doc_id,
                len(
                    {
                        position
                        for start in starts
                        for position in range(start, start + 8)
                    }
                ),
            )
        )
    overlaps_df = find_overlaps(
        documents(spark, rows), benchmark(spark, items), MatchConfig(8, 2, 0.5)
    )
    assert collect_rows(overlaps_df, "doc_id", "n_hit") == expected
    assert 0 < sum(hits for _, hits in expected) < 12 * 200


def test_keeps_clean_rows_sharing_id_with_contaminated_rows(spark):
    docs = documents(
        spark, [(1, BENCHMARK_ITEM), (1, "clean"), (None, BENCHMARK_ITEM), (None, None)]
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, BENCHMARK_ITEM)]))
    assert clean_df.columns == docs.columns
    assert collect_rows(clean_df, "doc_id", "text") == [(1, "clean"), (None, None)]


def test_empty_tables(spark):
    assert (
        collect_rows(
            find_overlaps(documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)]))
        )
        == []
    )
    assert collect_rows(
        find_overlaps(documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, []))
    ) == [(1, 12, 0, [], [])]


def test_query_matches_brute_force_and_sql(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for doc_id, n_words, n_hit, item_ids in brute_force_overlaps(
            rows, read_table_rows(corpus_dir, "benchmark", "item_id", "text")
        )
    ]
    actual = collect_rows(queries.benchmark_overlap(spark, corpus_dir))
    assert (
        actual
        == sort_rows(expected)
        == fetch_sql_rows(corpus_dir, crosscheck.BENCHMARK_OVERLAP)
    )
    assert any(row[-1] for row in expected)
