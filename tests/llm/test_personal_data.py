"""Tests for PII detection. All addresses and numbers here are synthetic."""

import re
from random import Random

from tests.llm.corpora import documents, make_edge_case_rows, sha256, read_table_rows
from tests.support import create_df, sort_rows, collect_rows
from tillflow.llm import personal_data, queries
from tillflow.llm.personal_data import PII_KINDS, BootstrapConfig, find_personal_data


def find_rule_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(digit << i % 2, 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_pii_values(spark, texts, **options):
    findings = collect_rows(
        find_personal_data(documents(spark, list(enumerate(texts))), **options)
    )
    spans = (
        (texts[doc_id], span)
        for doc_id, doc_spans in findings
        for span in doc_spans
        if not span.by_rule
    )
    return {(span.kind, text[span.start : span.end]) for text, span in spans}


def test_rules_match_reference_regexes_on_adversarial_text(spark, many_tasks):
    fragments = [
        "a",
        "_",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "25",
        "0255",
        "256",
        "😀",
        "b.c",
        "4111 1111 1111 1111",
    ]
    rng = Random(1)
    rows = [(doc_id, "".join(rng.choices(fragments, k=150))) for doc_id in range(300)]
    rows += [
        *make_edge_case_rows(),
        (-1, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1.1 99999999999999999999.1.1.1"),
    ]
    rows += [
        (-2, "1 " * 50_000 + "1x"),
        (-3, "x@y.zz " * 5000),
        *[(-4, "+49 30 1234567 +49 30 7654321")] * 2,
    ]
    findings_df = find_personal_data(documents(spark, rows))
    rule_spans_expr = "transform(filter(spans, span -> span.by_rule), span -> (span.kind, span.start, span.end))"
    assert collect_rows(findings_df, "doc_id", rule_spans_expr) == sort_rows(
        (doc_id, find_rule_spans(text)) for doc_id, text in rows
    )
    assert {kind for _, text in rows[:300] for kind, *_ in find_rule_spans(text)} >= {
        "email",
        "card",
        "phone",
    }


def test_only_high_confidence_contexts_detect_pii_missed_by_rules(spark):
    texts = [f"Please call me on +44 20 7946 0{number:03}" for number in range(12)]
    texts += [f"Write to user{number}@mail.example" for number in range(12)]
    texts += [
        f"See item {value}"
        for number in range(12)
        for value in (f"+44 20 7946 1{number:03}", 55500000 + number)
    ]
    texts += [
        "Please call me on (020) 7946-0999",
        "Write to kim [at] mail [dot] example",
        "Write to room-101b",
    ]
    assert detect_pii_values(spark, texts) == {
        ("phone", "(020) 7946-0999"),
        ("email", "kim [at] mail [dot] example"),
    }


def test_detected_values_seed_new_patterns_in_later_iterations(spark):
    seeds_df = create_df(
        spark,
        [("staff", f"S-1{number:04}") for number in range(200)],
        "kind string, value string",
    )
    texts = [f"badge S-1{number:04}" for number in range(215)]
    texts += [f"approved by S-1{number:04}" for number in range(200, 216)]
    first_pass_values = detect_pii_values(
        spark, texts, seeds=seeds_df, bootstrapping=BootstrapConfig(iterations=1)
    )
    assert first_pass_values == {("staff", f"S-1{number:04}") for number in range(215)}
    assert detect_pii_values(spark, texts, seeds=seeds_df) == first_pass_values | {
        ("staff", "S-10215")
    }


def test_bootstrapping_continues_when_only_confidence_increases(spark):
    seeds_df = create_df(
        spark,
        [("staff", f"S-1{number:04}") for number in range(200)],
        "kind string, value string",
    )
    # Confidence for "badge" rises from 200/217 to 0.985. "approved by" scores 15/20 of that: 0.69, then 0.74.
    texts = [f"badge S-1{number:04}" for number in range(215)]
    texts += [f"approved by S-1{number:04}" for number in range(200, 218)]
    assert detect_pii_values(spark, texts, seeds=seeds_df) == {
        ("staff", f"S-1{number:04}") for number in range(218)
    }


def test_bootstrapping_propagates_through_long_context_chain(spark):
    seeds_df = create_df(
        spark,
        [("staff", f"S-1{number:04}") for number in range(24)],
        "kind string, value string",
    )
    # Each context adds one value to the previous one's, and reaches min_confidence only once all the rest are known.
    contexts = ["badge", "owner", "clerk", "author", "signer", "holder"]
    texts = [
        f"{context} S-1{number:04}"
        for step, context in enumerate(contexts)
        for number in range(25 + step)
    ]
    actual = detect_pii_values(
        spark,
        texts,
        seeds=seeds_df,
        bootstrapping=BootstrapConfig(min_confidence=0.95, doubt=0.0),
    )
    assert actual == {("staff", f"S-1{number:04}") for number in range(30)}


def test_single_repeated_seed_does_not_create_pattern(spark):
    assert (
        detect_pii_values(
            spark, ["call +44 20 7946 0001"] * 50 + ["call 020 7946 0999"]
        )
        == set()
    )


def test_handles_empty_table_and_uses_no_python_udfs(spark, monkeypatch):
    captured_dfs = []
    original_materialize = personal_data.materialize
    monkeypatch.setattr(
        personal_data,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    monkeypatch.setattr(
        personal_data, "rolling_table", lambda spark: personal_data.materialize
    )
    findings_df = find_personal_data(documents(spark, []))
    assert collect_rows(findings_df) == []
    for df in [*captured_dfs, findings_df]:
        assert not re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().analyzed().toString()
        )


def test_query_matches_reference_rules_without_false_positives(spark, corpus_dir):
    expected = []
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_rule_spans(text)
        )
        expected.append(
            (
                doc_id,
                *map(serialized_spans.count, PII_KINDS),
                sha256(serialized_spans),
                serialized_spans,
            )
        )
    assert collect_rows(queries.personal_data_findings(spark, corpus_dir)) == sort_rows(
        expected
    )
