"""Tests for typo suggestions and duplicate detection against brute-force pairwise matching. The data is synthetic."""

import random
from collections import Counter
from itertools import combinations, permutations, product

import pytest

from tests.builders import customer, make_customers_df, sale, make_sales_df
from tests.comparison import assert_same_rows
from tillbook.identity.duplicates import match_similar_customers
from tillbook.identity.typos import suggest_orphan_matches


def single_char_deletions(text: str) -> set[str]:
    return {text[:i] + text[i + 1 :] for i in range(len(text))}


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return a in single_char_deletions(b) or b in single_char_deletions(a)


def within_one_typo(a: str | None, b: str | None) -> bool:
    transpositions = (
        a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a or "") - 1)
    )
    return bool(a and b) and (a == b or one_edit_apart(a, b) or b in transpositions)


def names_match(a: list[str], b: list[str]) -> bool:
    shorter, longer = sorted([a, b], key=len)
    return any(
        (x[1:] == y[1:] and within_one_typo(x[0], y[0])) or (len(x) > 1 and x == y[1:])
        for x in permutations(shorter)
        for y in permutations(longer)
    )


def find_connected_components(pairs) -> set[frozenset]:
    components = set()
    for pair in pairs:
        overlapping = {component for component in components if component & set(pair)}
        components = components - overlapping | {frozenset(pair).union(*overlapping)}
    return components


@pytest.mark.parametrize("known_share", [0.05, 0.5])
def test_suggestions_match_ids_at_edit_distance_one(spark, known_share):
    rng = random.Random(4)
    ids = [
        "".join(letters)
        for length in range(5)
        for letters in product("aA \N{GRINNING FACE}", repeat=length)
    ]
    known_ids = [*rng.sample(ids, int(known_share * len(ids))), "x" * 300]
    sale_counts = Counter([*rng.choices(ids, k=500), "", "x" * 299 + "y", None])
    sales = make_sales_df(
        spark,
        *(
            sale(n, customer_id=buyer_id)
            for n, buyer_id in enumerate(sale_counts.elements())
        ),
    )
    customers = make_customers_df(
        spark,
        *(customer(n, id=id_) for n, id_ in enumerate([*known_ids, *known_ids, None])),
    )

    expected = []
    for orphan in sale_counts.keys() - {*known_ids, None}:
        candidates = [id_ for id_ in known_ids if one_edit_apart(orphan, id_)]
        expected.append(
            (
                orphan,
                sale_counts[orphan],
                len(candidates),
                candidates[0] if len(candidates) == 1 else None,
            )
        )
    assert_same_rows(suggest_orphan_matches(sales, customers), expected)


def test_duplicate_customer_matching_rules(spark):
    other_profile = {"city": "Metz", "age": 60}
    cases = {
        "typo, numbered mailbox": (
            {"name": "Zoe Exmple", "email": " ZOE.12@shop.example", **other_profile},
            True,
        ),
        "reversed, tagged mailbox": (
            {"name": "Example, Zoé", "email": "zoe+new@shop.example", **other_profile},
            True,
        ),
        "nickname, city and age": (
            {"name": 'Zoé "Zed" Example', "email": None, "city": "NIMES ", "age": 31},
            True,
        ),
        "first letter lost": ({"name": "Zoé Xample"}, True),
        "slip in a short word": ({"name": "Zo Example"}, True),
        "middle initial": ({"name": "Zoe M Example"}, True),
        "slips all over": (
            {
                "name": "Zoé Exampel",
                "email": "zoey@shop.example",
                "city": "Nime",
                "age": 31,
            },
            True,
        ),
        "slip in the city only": ({"email": None, "city": "Nmies"}, True),
        "two mistyped words": ({"name": "Zoey Exampel"}, False),
        "namesake in town": ({"email": "other@shop.example", "age": 32}, False),
        "namesake of that age": (
            {"email": "zoe12@shop.example", "city": "Metz"},
            False,
        ),
        "relative": ({"name": "Max Example"}, False),
        "no name": ({"name": None}, False),
    }
    documents = []
    for case_index, (case, (overrides, _)) in enumerate(cases.items()):
        base_record = {
            "name": "Zoé Example",
            "email": "zoe@shop.example",
            "city": "Nîmes",
            "age": 30,
        }
        for side, record in enumerate([base_record, base_record | overrides]):
            # Give each case a unique name token and email domain to prevent matches across cases.
            name = record["name"] and f"{record['name']} {str(case_index) * 4}"
            email = record["email"] and record["email"].replace("@", f"@{case_index}.")
            case_fields = {"id": f"{case}/{side}", "name": name, "email": email}
            documents.append(customer(2 * case_index + side, **record | case_fields))
    matched = match_similar_customers(make_customers_df(spark, *documents)).select(
        "id", "group_id", "matched_id"
    )
    matching_cases = [case for case, (_, should_match) in cases.items() if should_match]
    expected = [
        (f"{case}/{side}", f"{case}/0", f"{case}/{1 - side}")
        for case in matching_cases
        for side in (0, 1)
    ]
    assert_same_rows(matched, expected)


def test_duplicate_groups_match_brute_force_connected_components(spark, large_run):
    rng = random.Random(6)
    customers = [
        customer(
            oid,
            name=" ".join(
                "".join(rng.choices("ab", k=rng.randint(2, 5)))
                for _ in range(rng.choice([1, 2, 2, 3]))
            ),
            email=rng.choice(
                [None, "", "none@shop.example", f"m{oid % 40}@shop.example"]
            ),
            city=rng.choice([None, "Lille", "Lile", "Llile", "Metz"]),
            age=rng.choice([None, 0, 30, 31, 32, 34]),
        )
        for oid in range(300)
    ]

    def is_match(a, b):
        same_email = a["email"] and a["email"] == b["email"]
        similar_age = a["age"] and b["age"] and abs(a["age"] - b["age"]) <= 1
        fields_match = same_email or (
            similar_age
            and any(within_one_typo(a[field], b[field]) for field in ("email", "city"))
        )
        return fields_match and names_match(a["name"].split(), b["name"].split())

    matching_pairs = {
        frozenset([a["id"], b["id"]])
        for a, b in combinations(customers, 2)
        if is_match(a, b)
    }
    actual = match_similar_customers(make_customers_df(spark, *customers)).collect()
    groups = find_connected_components(matching_pairs)
    assert (
        len(groups) > 10
        and {frozenset([row.id, row.matched_id]) for row in actual} <= matching_pairs
    )
    assert_same_rows(
        [row[:3] for row in actual],
        [(id_, min(group), len(group)) for group in groups for id_ in group],
    )


def test_shared_email_lowers_score_but_preserves_match(spark):
    pair = [
        customer(0, name="Zoe Example"),
        customer(1, name="Zoe Exampel", city="Metz"),
    ]
    unrelated_customers = [
        customer(2 + n, name=letter * 4) for n, letter in enumerate("abcdefghijklmn")
    ]
    for others, score in (([], 0.75), (unrelated_customers, 0.45)):
        customers = make_customers_df(
            spark,
            *(record | {"email": "family@shop.example"} for record in pair + others),
        )
        assert_same_rows(
            match_similar_customers(customers).select("id", "score"),
            [("c0", score), ("c1", score)],
        )


def test_large_duplicate_group_returns_one_row_per_member(spark):
    duplicates = (
        customer(oid, name="Test Account", email="none@shop.example")
        for oid in range(2000)
    )
    matched = match_similar_customers(make_customers_df(spark, *duplicates))
    assert (
        matched.select("group_id", "group_size", "score").collect()
        == [("c0", 2000, 1)] * 2000
    )
