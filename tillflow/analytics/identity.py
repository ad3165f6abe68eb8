"""Identity resolution: find customer accounts that belong to the same person.

Accounts are grouped by blocking keys, and each is scored against the account with the smallest ID in its
block. Only blocks that still contain several distinct persons after that are compared pairwise.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.classes import clv_segment
from tillflow.functions.text import words
from tillflow.operators.graph import connected_components
from tillflow.operators.skew import (
    hot_keys,
    lookup_join,
    null_safe_join,
    salted_lookup,
    ensure_parallelism,
)
from tillflow.rules import Rules
from tillflow.scratch import materialize
from tillflow.session import shuffle_tasks, shuffle_tasks_for_rows

# An email or phone shared by more accounts than this is treated as a placeholder.
MAX_ACCOUNTS_PER_CONTACT = 10

# Accented lower-case letters and their ASCII equivalents.
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"

_SUBSCRIBER_DIGITS = 10
_FIELDS = ("name", "email", "phone")

# Patterns for placeholder values, which are treated as missing.
_PLACEHOLDERS = {
    "name": r"\A((anonymous|customer|guest|test|unknown|user) ?)*\z",
    "email": r"\A(|na|no|nobody|noemail|none|noreply|null|test|unknown)(@|\z)|\.invalid\z",
    "phone": r"\A(|([0-9])\2*+|0?123456[0-9]*)\z",
}
# Per-field weights for (exact match, fuzzy match, mismatch). Missing values score zero.
_MATCH_WEIGHTS = {"name": (8, 6, -14), "email": (16, 12, -2), "phone": (13, 12, -2)}
_NAME_SIMILARITY_THRESHOLD = 0.8
_MATCH_THRESHOLD = 14
# A pair whose email or phone score reaches this is kept for review, however low its total score.
_STRONG_CONTACT_THRESHOLD = 8

_BLOCKING_COLUMNS = ("key_a", "key_b", "fields")
_ACCOUNTS_PER_TILE = 256


def shared_contact_clusters(
    customers: DataFrame, max_sharers: int = MAX_ACCOUNTS_PER_CONTACT
) -> DataFrame:
    """Cluster accounts transitively linked by an identical email or phone; `cluster_id` is the smallest ID."""
    accounts = materialize(customers.select("customer_id", "email", "phone"))
    contacts = accounts.unpivot(
        "customer_id", ["email", "phone"], "field", "value"
    ).filter("value <> ''")
    shared_contacts = (
        contacts.groupBy("field", "value")
        .agg(F.min("customer_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders").between(2, max_sharers))
    )
    edges = salted_lookup(
        contacts, shared_contacts, "value", "inner", also_on=["field"]
    ).select("customer_id", "first_holder")
    clusters = connected_components(edges).toDF("customer_id", "cluster_id")
    cluster_sizes = clusters.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return accounts.join(
        lookup_join(clusters, cluster_sizes, "cluster_id"), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(cluster_id, customer_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def value_per_person(
    orders: DataFrame, customers: DataFrame, rules: Rules
) -> DataFrame:
    """Compute lifetime value and CLV segment per person, combining accounts that share contact details.

    `best_account_segment` is the segment of the person's highest-value account. If it is lower than
    `clv_segment`, account-level reports undervalue them. Each unknown account counts as a separate person.
    """
    account_totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("value")
    )
    return (
        account_totals.join(shared_contact_clusters(customers), "customer_id", "left")
        .groupBy(F.coalesce("cluster_id", "customer_id").alias("person_id"))
        .agg(
            F.count("*").alias("buying_accounts"),
            F.sum("orders").alias("total_orders"),
            F.sum("value").alias("lifetime_value"),
            clv_segment(F.sum("value"), rules).alias("clv_segment"),
            clv_segment(F.max("value"), rules).alias("best_account_segment"),
        )
    )


def similar_accounts(customers: DataFrame) -> DataFrame:
    """Link and score accounts that fuzzy-match on two of name, email and phone, or share an email or phone.

    Names are compared ignoring case, accents, punctuation and word order; emails with their domain but
    without dots or a `+tag` in the local part; phones by their last ten digits. Two normalised values
    fuzzy-match if deleting at most one character from each makes them equal, which covers one substitution,
    deletion, insertion or transposition. Digits in emails must agree, since they distinguish people with
    the same name.

    Each field raises or lowers the `score`. An email or phone is down-weighted by the number of distinct
    people using it, which discounts shared placeholders while allowing any number of accounts per person.
    Common names are also down-weighted, but the penalty is capped so that it cannot undo a match.

    Each row links `customer_id` to a smaller `matched_customer_id`, lists the fields it is `matched_on`
    and gives each field's similarity from 0 to 1. The `verdict` is 'match', or 'review' for accounts that
    share a contact but score below the match threshold, such as members of one household. `person_id` is
    the smallest customer ID in the connected component of matches. Not every pair is returned, but any two
    matching accounts resolve to the same person. Review links point to the smallest customer ID with the
    shared details.
    """
    normalised = materialize(
        _with_value_frequencies(materialize(normalise_match_fields(customers)))
    )
    similarity_keys = (
        _build_similarity_keys(normalised)
        .groupBy("customer_id")
        .pivot("field", list(_FIELDS))
        .agg(F.first("keys"))
    )
    # Every blocking key needs an email or phone, so drop accounts that can only match on name.
    similarity_keys = similarity_keys.dropna(how="all", subset=_FIELDS[1:])
    accounts = materialize(
        normalised.join(
            similarity_keys.toDF(
                "customer_id", *(f"{field}_keys" for field in _FIELDS)
            ),
            "customer_id",
        )
    )
    blocking_keys = materialize(_build_blocking_keys(accounts))
    blocks = (
        blocking_keys.groupBy(*_BLOCKING_COLUMNS)
        .agg(
            F.min("customer_id").alias("matched_customer_id"),
            F.count("*").alias("holders"),
        )
        .filter("holders > 1")
    )
    block_members = materialize(
        salted_lookup(
            blocking_keys, blocks, "key_a", "inner", also_on=["key_b", "fields"]
        )
    )
    candidates = block_members.select("customer_id", "matched_customer_id").filter(
        "customer_id <> matched_customer_id"
    )
    pairs = lookup_join(
        candidates.distinct().join(accounts, "customer_id"),
        _add_matched_prefix(accounts),
        "matched_customer_id",
    )
    links = materialize(_score_pairs(pairs))
    person_ids = _resolve_person_ids(links)
    additional_matches = materialize(
        _find_additional_matches(
            block_members.filter("holders > 2"), accounts, person_ids
        )
    )
    if not additional_matches.isEmpty():
        links = links.unionByName(additional_matches)
        person_ids = _resolve_person_ids(links)
    return links.join(person_ids, "customer_id", "left").select(
        "customer_id",
        "matched_customer_id",
        "verdict",
        F.coalesce("person_id", "customer_id").alias("person_id"),
        F.array_join("alike", ",").alias("matched_on"),
        *(f"{field}_similarity" for field in _FIELDS),
        "score",
    )


def normalise_match_fields(customers: DataFrame) -> DataFrame:
    """Normalise each account's `name`, `email` and `phone` for matching, replacing placeholders with null."""

    def tokenise(text: Column) -> Column:
        return words(F.translate(F.lower(text), _ACCENTED, _UNACCENTED))

    email_parts = F.split(F.lower(F.trim("email")), "@| at ", 2)
    local_part = F.array_join(tokenise(F.substring_index(email_parts[0], "+", 1)), "")
    normalised_columns = {
        "name": F.array_join(F.sort_array(tokenise(F.col("full_name"))), " "),
        "email": F.concat_ws("@", local_part, F.get(email_parts, 1)),
        "phone": F.right(F.translate("phone", "+", ""), F.lit(_SUBSCRIBER_DIGITS)),
    }
    cleaned_columns = (
        F.when(~column.rlike(_PLACEHOLDERS[field]), column).alias(field)
        for field, column in normalised_columns.items()
    )
    return customers.select("customer_id", *cleaned_columns)


def _with_value_frequencies(normalised: DataFrame) -> DataFrame:
    """Add `<field>_sharers`: the number of accounts per name, and of distinct people per email or phone.

    People are identified by the first two letters of each name token, which typos rarely affect.
    """
    name_prefixes = F.array_sort(
        F.transform(F.split("name", " "), lambda word: F.left(word, F.lit(2)))
    )
    person_key = F.coalesce(
        F.array_join(name_prefixes, ""), F.concat_ws(" ", "email", "phone")
    )
    result = normalised
    for field in _FIELDS:
        frequency = F.count("*") if field == "name" else F.count_distinct(person_key)
        counts = (
            normalised.groupBy(field)
            .agg(frequency.alias(f"{field}_sharers"))
            .filter(f"{field}_sharers > 1")
        )
        result = salted_lookup(result, counts, field, hot=hot_keys(normalised, field))
    return result


def _add_matched_prefix(accounts: DataFrame) -> DataFrame:
    return accounts.toDF(
        *(
            name if name in _BLOCKING_COLUMNS else f"matched_{name}"
            for name in accounts.columns
        )
    )


def _score_pairs(pairs: DataFrame, *extra_columns: str) -> DataFrame:
    """Score account pairs and return those that match or need review, passing through `extra_columns`."""
    matched_fields = (
        F.when(F.arrays_overlap(f"{field}_keys", f"matched_{field}_keys"), field)
        for field in sorted(_FIELDS)
    )
    similarities = {
        f"{field}_similarity": _similarity(field, f"matched_{field}")
        for field in _FIELDS
    }
    return (
        pairs.withColumns({"alike": F.array(*matched_fields), **similarities})
        .withColumn("score", sum(map(_score_field, _FIELDS)))
        .filter(
            (F.col("score") >= _MATCH_THRESHOLD)
            | (F.greatest(*map(_score_field, _FIELDS[1:])) >= _STRONG_CONTACT_THRESHOLD)
        )
        .withColumn(
            "verdict",
            F.when(F.col("score") >= _MATCH_THRESHOLD, "match").otherwise("review"),
        )
        .select(
            "customer_id",
            "matched_customer_id",
            "alike",
            *similarities,
            "score",
            "verdict",
            *extra_columns,
        )
    )


def _resolve_person_ids(links: DataFrame) -> DataFrame:
    matches = links.filter("verdict = 'match'").select(
        "customer_id", "matched_customer_id"
    )
    return connected_components(matches).toDF("customer_id", "person_id")


def _find_additional_matches(
    block_members: DataFrame, accounts: DataFrame, person_ids: DataFrame
) -> DataFrame:
    """Find matches across different person IDs within each block, one per account and matched person.

    Accounts with identical normalised fields score the same against any other account, and at least as
    high against each other. The one with the smallest ID therefore acts as their representative, and its
    duplicates are scored only against it.
    """
    candidates = materialize(
        block_members.select("customer_id", *_BLOCKING_COLUMNS)
        .join(accounts, "customer_id")
        .filter(_score_upper_bound() >= _MATCH_THRESHOLD)
        .join(person_ids, "customer_id", "left")
        .withColumn("person_id", F.coalesce("person_id", "customer_id"))
    )
    representative_ids = (
        candidates.groupBy(*_FIELDS)
        .agg(F.min("customer_id").alias("customer_id"))
        .select("customer_id")
    )
    representatives = materialize(
        candidates.join(representative_ids, "customer_id", "semi")
    )
    representative_lookup = _add_matched_prefix(representatives).withColumns(
        {field: F.col(f"matched_{field}") for field in _FIELDS}
    )
    duplicate_pairs = null_safe_join(
        candidates, representative_lookup, [*_BLOCKING_COLUMNS, *_FIELDS]
    )
    pairs = duplicate_pairs.unionByName(_generate_tiled_pairs(representatives))
    cross_person_pairs = pairs.filter(
        "customer_id > matched_customer_id AND person_id <> matched_person_id"
    )
    matches = _score_pairs(cross_person_pairs, "matched_person_id").filter(
        "verdict = 'match'"
    )
    link = F.min_by(
        F.struct(*matches.drop("matched_person_id").columns), "matched_customer_id"
    )
    return (
        matches.groupBy("customer_id", "matched_person_id")
        .agg(link.alias("link"))
        .select("link.*")
    )


def _score_upper_bound() -> Column:
    """Return an account's maximum possible score from its name and the contacts in the block's `fields`.

    Pruning on this bound loses no matches: a pair that also scores on the other contact appears in a
    block keyed on both contacts.
    """

    def max_field_score(field: str) -> Column:
        is_scored = (
            F.col("name").isNotNull()
            if field == "name"
            else F.col("fields").contains(field)
        )
        return F.when(
            is_scored,
            F.greatest(
                _MATCH_WEIGHTS[field][0] - _frequency_penalty(field, ""), F.lit(0)
            ),
        ).otherwise(0)

    return sum(map(max_field_score, _FIELDS))


def _generate_tiled_pairs(block_members: DataFrame) -> DataFrame:
    """Generate all account pairs in blocks with multiple persons, using a separate join key per tile pair."""
    num_tiles = F.ceil(F.count("*") / _ACCOUNTS_PER_TILE).alias("tiles")
    blocks = block_members.groupBy(*_BLOCKING_COLUMNS).agg(
        num_tiles, F.expr("min(person_id) < max(person_id) AS mixed")
    )
    left = (
        null_safe_join(block_members, blocks.filter("mixed"), _BLOCKING_COLUMNS)
        .withColumn("tile", F.pmod(F.xxhash64("customer_id"), "tiles"))
        .withColumn("other_tile", F.expr("explode(sequence(0, tiles - 1))"))
        .drop("tiles", "mixed")
    )
    right = _add_matched_prefix(left).withColumnsRenamed(
        {"matched_tile": "other_tile", "matched_other_tile": "tile"}
    )
    # The join output is much larger than its input, so fix the partition count to prevent AQE coalescing.
    join_keys = [*_BLOCKING_COLUMNS, "tile", "other_tile"]
    num_partitions = shuffle_tasks(block_members.sparkSession)
    pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return pairs.drop("tile", "other_tile")


def _frequency_penalty(field: str, *prefixes: str) -> Column:
    # A frequency of two is not penalised, as it may be one person with a typo in their name.
    penalty = F.log2(
        F.greatest(*(f"{prefix}{field}_sharers" for prefix in prefixes), F.lit(2)) / 2
    )
    return F.least(penalty, F.lit(2)) if field == "name" else 4 * penalty


def _score_field(field: str) -> Column:
    exact_weight, fuzzy_weight, mismatch_weight = _MATCH_WEIGHTS[field]
    similarity = F.col(f"{field}_similarity")
    penalty = _frequency_penalty(field, "", "matched_")
    is_fuzzy_match = F.array_contains("alike", field) | (
        F.lit(field == "name") & (similarity >= _NAME_SIMILARITY_THRESHOLD)
    )
    return (
        F.when(similarity.isNull(), 0)
        .when(similarity == 1, F.greatest(exact_weight - penalty, F.lit(0)))
        .when(is_fuzzy_match, F.greatest(fuzzy_weight - penalty, F.lit(0)))
        .otherwise(mismatch_weight)
    )


def _build_similarity_keys(normalised: DataFrame) -> DataFrame:
    """Build `keys` per account and field, such that two values fuzzy-match if and only if they share a key.

    Keys are hashes of the value and its single-character deletions (symmetric delete). Keys not shared
    with another account are dropped, so a value with no exact or fuzzy match produces no row.
    """
    spark = normalised.sparkSession
    account_values = normalised.unpivot(
        "customer_id", list(_FIELDS), "field", "value"
    ).filter("value <> ''")
    distinct_values = materialize(
        account_values.groupBy("field", "value")
        .agg(F.expr("count(*) > 1 AS repeated"))
        .withColumn("number", F.monotonically_increasing_id())
    )
    num_partitions = shuffle_tasks_for_rows(
        spark,
        distinct_values.selectExpr("zeroifnull(sum(length(value) + 1))").first()[0],
    )

    def build_key(value: Column | str) -> Column:
        # Deleting a token's first letter can change the token order in a name, so sort again.
        return F.xxhash64("field", F.sort_array(F.split(value, " "))).alias("key")

    is_deletable = "NOT (field = 'email' AND substr(value, at, 1) RLIKE '[0-9]')"
    deletion_variant = F.expr(
        "if(at = 0, value, overlay(value PLACING '' FROM at FOR 1))"
    )
    key_window = Window.partitionBy("key")
    fuzzy_keys = (
        ensure_parallelism(distinct_values)
        .selectExpr(
            "field", "value", "number", "explode(sequence(0, length(value))) AS at"
        )
        .filter(f"at = 0 OR ({is_deletable})")
        # There is one row per character, so shuffle only once and carry just the value ID and hash.
        .select("number", build_key(deletion_variant))
        .repartition(num_partitions, "key")
        .withColumn(
            "shared",
            F.min("number").over(key_window) < F.max("number").over(key_window),
        )
        .filter("shared")
        .drop("shared")
    )
    exact_keys = distinct_values.filter("repeated").select("number", build_key("value"))
    value_keys = distinct_values.join(
        fuzzy_keys.union(exact_keys)
        .groupBy("number")
        .agg(F.collect_set("key").alias("keys")),
        "number",
    )
    return salted_lookup(
        account_values,
        value_keys.select("field", "value", "keys"),
        "value",
        "inner",
        also_on=["field"],
    )


def _build_blocking_keys(accounts: DataFrame) -> DataFrame:
    """Build blocking keys from one similarity key for each of two `fields`, or from an exact email or phone."""

    def build_key_struct(fields: str, keys_a: str, keys_b: str) -> Column:
        return F.struct(
            F.lit(fields).alias("fields"),
            F.col(keys_a).alias("keys_a"),
            F.col(keys_b).alias("keys_b"),
        )

    fuzzy_structs = [
        build_key_struct(f"{a},{b}", f"{a}_keys", f"{b}_keys")
        for a, b in combinations(_FIELDS, 2)
    ]
    exact_structs = [
        build_key_struct(field, f"{field}_whole", f"{field}_whole")
        for field in ("email", "phone")
    ]
    contact_hashes = {
        f"{field}_whole": F.when(
            F.isnotnull(f"{field}_keys"), F.array(F.xxhash64(field))
        )
        for field in _FIELDS[1:]
    }
    return (
        accounts.withColumns(contact_hashes)
        .select("customer_id", F.inline(F.array(*fuzzy_structs, *exact_structs)))
        .withColumn("key_a", F.explode("keys_a"))
        .withColumn("key_b", F.explode("keys_b"))
        .select("customer_id", "fields", "key_a", "key_b")
    )


def _similarity(left: str, right: str) -> Column:
    return 1 - F.try_divide(
        F.levenshtein(left, right), F.greatest(F.length(left), F.length(right))
    )
