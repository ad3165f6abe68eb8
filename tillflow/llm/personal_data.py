"""Detect personal data (PII) with regex rules and context patterns bootstrapped from their matches.

Rule matches are the seeds. The tokens around each identifier-like string (an instance) are its context
patterns, and patterns and instances form a bipartite graph. A pattern is trusted for a PII kind if most
of its instances are of that kind. It then propagates that label to its other instances, which in turn
contribute their confidence to further patterns (based on Agichtein and Gravano, DL 2000).

Uses only built-in Spark SQL functions. The corpus is scanned once, and only short mentions are shuffled.
"""

from dataclasses import dataclass
from decimal import Decimal
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.rows import row_key
from tillflow.operators.skew import lookup_join, null_safe_join
from tillflow.scratch import materialize, rolling_table

# Possessive quantifiers and match-start assertions keep matching linear and avoid JVM stack
# overflows on long runs of letters or digits. They do not change what matches.
_RULE_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PII_KINDS = tuple(_RULE_PATTERNS)

# Matches potential identifiers: an obfuscated email address, an IPv6 address, a grouped number, or a
# token containing a digit or an at sign.
_CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9_@.+-])(?:"
    r"[A-Za-z0-9_.+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++"
    r"|[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![A-Za-z0-9])"
    r"|\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){5,30}+(?![A-Za-z_@])"
    r"|(?=[A-Za-z_.+-]*+[0-9@])[A-Za-z0-9@][A-Za-z0-9_@.+-]{4,}[A-Za-z0-9]"
    r")"
)
_MAX_CANDIDATE_LENGTH = 254

# Minimal format checks a string must pass to be labelled as one of these kinds from context alone.
_PLAUSIBILITY_PATTERNS = {
    "email": r"@|[\[(]at[\])]",
    "ip": r"^[0-9A-Fa-f]++[.:][0-9A-Fa-f.:]++$",
    "card": r"^(?:[ .-]?[0-9Xx]){12,19}$",
    "phone": r"^\+?(?:[ ().-]{0,2}[0-9]){6,15}$",
}

_CONTEXT_CHARS = 60
_CONTEXT_TOKEN = r"\p{L}+|[^\p{L}\s]+"


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping settings. Pattern confidence is sum(instance confidences) / (instance count + `doubt`).

    With the defaults, a pattern needs seven seeds to label one unknown instance. Unless `iterations`
    is set, bootstrapping runs until no confidence increases. Convergence is guaranteed because
    confidences are rounded to nine decimal places, never decrease and never exceed 1.
    """

    iterations: int | None = None
    min_confidence: float = 0.7
    doubt: float = 2.0


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrapping: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return (doc_id, spans) with the detected PII for every (doc_id, text) row.

    Each span has a kind, an end-exclusive code point range, `by_rule` and a confidence. Spans are
    sorted by kind in `PII_KINDS` order, then by start. Spans inferred from context never overlap a
    rule match. Optional `seeds`, rows of (kind, value), are also reported and can introduce new kinds.
    Null or empty text has no spans. Duplicate rows and null ids are preserved, and duplicates add no
    evidence. Other columns are ignored.
    """
    matches = materialize(_find_matches(documents))
    mentions = materialize(_extract_mentions(matches.filter("detector IS NOT NULL")))

    all_seeds = mentions.filter("by_rule").selectExpr("instance", "detector AS kind")
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select(F.lower("value"), "kind").dropna())
    labels = _bootstrap(
        _build_pattern_graph(mentions, bootstrapping), all_seeds, bootstrapping
    )

    rule_mentions = mentions.filter("by_rule").withColumns(
        {"kind": F.col("detector"), "confidence": F.lit(1.0)}
    )
    inferred_mentions = lookup_join(
        mentions.filter("NOT by_rule"), labels, "instance", "inner"
    )
    kind_order = F.coalesce(
        F.nullifzero(F.array_position(F.lit(list(PII_KINDS)), F.col("kind"))),
        F.lit(len(PII_KINDS) + 1),
    )
    span = F.struct("kind", "start", "end", "by_rule", "confidence").alias("span")
    spans = F.sort_array(F.collect_list(F.struct(kind_order, span)))["span"].alias(
        "spans"
    )
    spans_by_row = (
        rule_mentions.unionByName(inferred_mentions).groupBy("row_key").agg(spans)
    )
    rows = matches.filter("coalesce(number, 0) = 0").select("row_key", "doc_id")
    return lookup_join(rows, spans_by_row, "row_key").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def _find_matches(documents: DataFrame) -> DataFrame:
    """Return one row per detector match, with the length of the preceding gap, or one row for a text with no matches."""
    text = F.col("text")

    def extract_matches(detector: str, pattern: str) -> Column:
        values = F.regexp_extract_all(text, F.lit(pattern), 0)
        gaps = F.split(text, pattern)
        with_context = F.arrays_zip(
            values.alias("value"),
            gaps.alias("before"),
            F.slice(gaps, 2, 1 << 30).alias("after"),
        )
        match_structs = F.transform(
            F.filter(with_context, lambda match: match.value.isNotNull()),
            lambda match: F.struct(
                F.lit(detector).alias("detector"),
                match.value.alias("value"),
                F.length(match.before).alias("gap"),
                F.right(match.before, F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(match.after, F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )
        return F.when(text.rlike(pattern), match_structs).otherwise(F.array())

    detectors = {**_RULE_PATTERNS, "candidate": _CANDIDATE_PATTERN}
    matches = F.when(
        text.rlike(r"[0-9@\[(]"),
        F.concat(*(extract_matches(*detector) for detector in detectors.items())),
    )
    keyed = documents.select(row_key(documents).alias("row_key"), "doc_id", "text")
    exploded = keyed.select(
        "row_key", "doc_id", F.posexplode_outer(matches).alias("number", "match")
    )
    return exploded.select("row_key", "doc_id", "number", "match.*")


def _extract_mentions(matches: DataFrame) -> DataFrame:
    """Return valid rule matches and the candidates that do not overlap them, with offsets and context patterns."""
    cumulative_window = Window.partitionBy("row_key", "detector").orderBy("number")
    valid_matches = (
        matches.distinct()
        .withColumn(
            "end", F.sum(F.col("gap") + F.length("value")).over(cumulative_window)
        )
        .withColumns(
            {
                "start": F.col("end") - F.length("value"),
                "by_rule": F.col("detector") != "candidate",
            }
        )
        .filter(_is_valid(F.col("detector"), F.col("value")))
    )
    doc_window = Window.partitionBy("row_key")
    last_end = F.max(F.when(F.col("by_rule"), F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_start = F.min(F.when(F.col("by_rule"), F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (last_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
    return (
        valid_matches.withColumn("overlaps_rule", overlaps)
        .filter("by_rule OR NOT overlaps_rule")
        .select(
            "row_key",
            "detector",
            "by_rule",
            "start",
            "end",
            F.lower("value").alias("instance"),
            _context_patterns(),
        )
    )


def _is_valid(detector: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    has_valid_octets = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        F.when(detector == "ip", has_valid_octets)
        .when(
            detector == "card",
            F.when(F.length(digits).between(16, 19), _passes_luhn(digits)),
        )
        .when(detector == "phone", F.length(digits).between(8, 15))
        .when(detector == "candidate", F.length(value) <= _MAX_CANDIDATE_LENGTH)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("."), 0).cast(
        "array<int>"
    )
    weighted = F.transform(
        reversed_digits, lambda digit, index: digit * (1 + index % 2)
    )
    checksum = F.aggregate(
        weighted, F.lit(0), lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x)
    )
    return checksum % 10 == 0


def _context_patterns() -> Column:
    """Build a mention's context patterns: the previous one to three tokens, the next two, and one on each side."""

    def tokenize(col_name: str) -> Column:
        return F.regexp_extract_all(
            F.regexp_replace(F.lower(col_name), "[0-9]+", "0"), F.lit(_CONTEXT_TOKEN), 0
        )

    before = tokenize("before")
    after = tokenize("after")

    def build_pattern(num_before: int, num_after: int) -> Column:
        parts = [
            F.slice(before, -max(num_before, 1), num_before),
            F.lit("_"),
            F.slice(after, 1, num_after),
        ]
        return F.when(
            (F.size(before) >= num_before) & (F.size(after) >= num_after),
            F.concat_ws(" ", *parts),
        )

    context_sizes = [(1, 0), (2, 0), (3, 0), (0, 2), (1, 1)]
    return F.array_compact(
        F.array(*(build_pattern(*sizes) for sizes in context_sizes))
    ).alias("patterns")


def _build_pattern_graph(
    mentions: DataFrame, bootstrapping: BootstrapConfig
) -> DataFrame:
    """Return (pattern, instance, degree) edges, excluding patterns with too few instances to reach `min_confidence`."""
    edges = mentions.select(
        F.explode("patterns").alias("pattern"), "instance"
    ).distinct()
    degrees = edges.groupBy("pattern").agg(F.count("*").alias("degree"))
    max_confidence = F.col("degree") / (F.col("degree") + bootstrapping.doubt)
    return materialize(
        lookup_join(
            edges,
            degrees.filter(max_confidence >= bootstrapping.min_confidence),
            "pattern",
            "inner",
        )
    )


def _bootstrap(
    graph: DataFrame, seeds: DataFrame, bootstrapping: BootstrapConfig
) -> DataFrame:
    """Return (instance, kind, confidence) for the seeds and every instance labelled by a trusted pattern."""
    checkpoint = rolling_table(graph.sparkSession)

    def select_best_labels(candidates: DataFrame) -> DataFrame:
        best = candidates.groupBy("instance").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        return checkpoint(best.select("instance", "best.kind", "best.confidence"))

    is_plausible = F.coalesce(
        *(
            F.when(F.col("kind") == kind, F.col("instance").rlike(regex))
            for kind, regex in _PLAUSIBILITY_PATTERNS.items()
        ),
        F.lit(True),
    )
    confidence = F.round(
        F.sum("confidence") / (F.col("degree") + bootstrapping.doubt), 9
    ).alias("confidence")
    labels = select_best_labels(seeds.withColumn("confidence", F.lit(1.0)))
    total = _total_confidence(labels)
    for _ in islice(count(), bootstrapping.iterations):
        pattern_scores = (
            lookup_join(graph, labels, "instance", "inner")
            .groupBy("pattern", "degree", "kind")
            .agg(confidence)
        )
        trusted_patterns = pattern_scores.filter(
            F.col("confidence") >= bootstrapping.min_confidence
        ).drop("degree")
        propagated = (
            null_safe_join(graph, trusted_patterns, ["pattern"])
            .filter(is_plausible)
            .select(*labels.columns)
        )
        labels = select_best_labels(labels.union(propagated))
        previous_total = total
        total = _total_confidence(labels)
        if total == previous_total:
            break
    return labels


def _total_confidence(labels: DataFrame) -> Decimal | None:
    """Return the exact sum of confidences. They never decrease, so an unchanged sum indicates convergence."""
    return labels.agg(F.sum(F.col("confidence").cast("decimal(18, 9)"))).first()[0]
