"""Tests for identity resolution. All names and contact details are synthetic."""

import random
import string

from tests.support import get_executed_plan, create_df, collect_rows
from tillflow.analytics import identity
from tillflow.analytics.identity import shared_contact_clusters, similar_accounts

SCHEMA = "customer_id string, full_name string, email string, phone string"


def test_clustering_ignores_placeholder_and_blank_contacts(spark):
    accounts = [(f"ten{n}", None, "family@shop.test", "") for n in range(10)]
    accounts += [(f"eleven{n:02d}", None, "", "0000000000") for n in range(11)]
    accounts += [
        ("a", None, "x", "1"),
        ("b", None, "y", "1"),
        ("c", None, "y", None),
        ("d", None, "1", None),
    ]
    clusters = shared_contact_clusters(create_df(spark, accounts, SCHEMA))
    assert clusters.count() == len(accounts)
    assert set(
        collect_rows(clusters.filter("cluster_size > 1"), "cluster_id", "cluster_size")
    ) == {("a", 3), ("ten0", 10)}


def test_match_requires_two_similar_fields(spark):
    accounts = [
        ("a1", "Marisol Quenneville", "marisol.quenneville@shop.test", "+15550100231"),
        ("a2", "QUENNEVILLE, Marísol", "marisolquenneville+deals@shop.test", None),
        ("a3", "Marisol Quennevile", "unrelated@shop.test", "05550100213"),
        ("b1", "Tobiah Wrenfield", "twrenfield@shop.test", "+15550177460"),
        ("b2", "Tobias Wrenfield", "twrenfeild at shop.test", "+15550177469"),
        ("c1", "Juno Larkspur", "juno.larkspur1@shop.test", "+15550111111"),
        ("c2", "Juno Larkspur", "juno.larkspur2@shop.test", "+15550199888"),
        ("d1", "Ida Marsh", "household@shop.test", None),
        ("d2", "Per Holm", "household@shop.test", None),
        ("e1", None, "", ""),
        ("e2", "", "", ""),
    ]
    accounts += [
        (f"guest{n}", "Guest User", "none@placeholder.invalid", "0000000000")
        for n in range(11)
    ]
    matches = similar_accounts(create_df(spark, accounts, SCHEMA))

    assert collect_rows(
        matches,
        "customer_id",
        "matched_customer_id",
        "verdict",
        "person_id",
        "matched_on",
    ) == [
        ("a2", "a1", "match", "a1", "email,name"),
        ("a3", "a1", "match", "a1", "name,phone"),
        ("b2", "b1", "match", "b1", "email,name,phone"),
        ("d2", "d1", "review", "d2", "email"),
    ]
    assert collect_rows(
        matches,
        "customer_id",
        "name_similarity",
        "email_similarity",
        "phone_similarity",
    )[::2] == [
        ("a2", 1.0, 1.0, None),
        ("b2", 1 - 1 / 16, 0.9, 0.9),
    ]


def test_matching_distinguishes_email_domains_and_ignores_unrelated_accounts(spark):
    accounts = [
        ("n1", "Rahul Rao", "rahul@one.test", "5550100111"),
        ("n2", "Rahul Rao", "rahul@two.test", "5550177"),
    ]
    accounts += [
        ("s1", "Li Wu", "info@wu.test", None),
        ("s2", "Li Wo", "info@wu.test", None),
    ]
    accounts += [
        (f"t{n:02}", "Ada Quill", f"ada+{n}@quill.test", None) for n in range(11)
    ]
    unrelated_accounts = [
        (f"x{n}", "Li Wu", f"info@firm{n}.test", str(7**n)[-10:]) for n in range(20, 80)
    ]
    expected = [("s2", "s1"), *((f"t{n:02}", "t00") for n in range(1, 11))]
    for rows in (accounts, accounts + unrelated_accounts):
        assert (
            collect_rows(
                similar_accounts(create_df(spark, rows, SCHEMA)),
                "customer_id",
                "person_id",
            )
            == expected
        )


def test_household_member_with_lowest_id_does_not_mask_matches(spark, monkeypatch):
    monkeypatch.setattr(identity, "_ACCOUNTS_PER_TILE", 1, raising=False)
    accounts = [
        ("a1", "Maria Smithers", "maria@one.test", "5550100231"),
        ("a2", "Jonathan Smithers", "jon@two.test", "5550100231"),
        ("a3", "Jonatan Smithes", "smithy@three.test", "5550100231"),
        ("b1", "Ida Marsh", "household@shop.test", None),
        *((f"b{n}", "Per Holm", "household@shop.test", None) for n in (2, 3, 4)),
    ]
    matches = similar_accounts(create_df(spark, accounts, SCHEMA)).filter(
        "verdict = 'match'"
    )
    assert collect_rows(
        matches, "customer_id", "matched_customer_id", "person_id", "matched_on"
    ) == [
        ("a3", "a2", "a2", "phone"),
        ("b3", "b2", "b2", "email,name"),
        ("b4", "b2", "b2", "email,name"),
    ]


def test_similarity_keys_explode_deletion_variants_once_and_skip_unmatched_values(
    spark, many_tasks
):
    accounts = [
        ("a", "Anna Quill", "anna@one.test", "5550100231"),
        ("b", "Anna Quill", "quill@two.test", "5550100232"),
        ("c", "Per Hollm", "per@three.test", "5550177460"),
    ]
    keys = identity._build_similarity_keys(
        identity.normalise_match_fields(create_df(spark, accounts, SCHEMA))
    )
    expected = [
        (customer_id, field, 1) for customer_id in "ab" for field in ("name", "phone")
    ]
    assert collect_rows(keys, "customer_id", "field", "size(keys)") == expected
    assert get_executed_plan(keys).count("Generate explode") == 1


def test_precision_and_recall_with_common_names_and_shared_contacts(spark):
    rng, accounts = random.Random(1), []
    for i in range(600):
        given_name = rng.choice(
            ["amit", "priya", "rahul", "neha", "john", "maria", "wei", "omar"]
        )
        surname = ["singh", "kumar", "patel", "garcia", "chen"][i // 2 % 5]
        domain = "".join(rng.choices(string.ascii_lowercase, k=6))
        email = "till@store.test" if i % 10 == 0 else f"{given_name}@{domain}.test"
        phone, new_phone = (str(rng.randrange(10**9, 10**10)) for _ in range(2))
        accounts.append(
            (
                f"a{i}",
                f"{given_name} {surname}",
                email,
                accounts[-1][3] if i % 10 == 9 else phone,
            )
        )
        if i % 6 == 1:
            accounts.append((f"b{i}", f"{surname} {given_name[:-1]}", email, new_phone))
        if i % 6 == 4:
            accounts.append(
                (f"b{i}", f"{given_name} {surname}", None, phone[:-1] + "0")
            )
    matches = similar_accounts(create_df(spark, accounts, SCHEMA)).filter(
        "verdict = 'match'"
    )
    is_correct = [
        left[1:] == right[1:]
        for left, right in collect_rows(matches, "customer_id", "matched_customer_id")
    ]
    assert sum(is_correct) >= 0.95 * 200 and sum(is_correct) >= 0.93 * len(is_correct)


def test_finds_all_duplicates_with_one_typo_per_field_without_false_positives(spark):
    rng = random.Random(0)

    def random_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    def add_typo(word):
        pos = rng.randrange(1, len(word) - 1)
        edits = [
            "x" + word[pos + 1],
            word[pos + 1],
            "x" + word[pos : pos + 2],
            word[pos + 1] + word[pos],
        ]
        return word[:pos] + rng.choice(edits) + word[pos + 2 :]

    accounts = []
    for i in range(400):
        given_name = rng.choice(["ada", "bo", "cyrus"])
        surname = "q" + random_string(string.ascii_lowercase, 7)
        accounts.append(
            (
                f"a{i}",
                f"{given_name} {surname}",
                f"{given_name}.{surname}@shop.test",
                random_string(string.digits, 10),
            )
        )
        if i % 2:
            name = f"{add_typo(surname)}, {given_name}"
            email = f"{given_name}{add_typo(surname)}@shop.test"
            accounts.append((f"b{i}", name, email, None))

    actual = collect_rows(
        similar_accounts(create_df(spark, accounts, SCHEMA)), "customer_id", "person_id"
    )
    assert actual == sorted((f"b{i}", f"a{i}") for i in range(1, 400, 2))
