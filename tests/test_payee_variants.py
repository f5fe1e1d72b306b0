"""Tests for merging payee name variants. All names are fictional."""

from __future__ import annotations

from daybook.plans.spending import merge_payee_variants, recurring_charges, top_payees
from tests.comparing import index_by_key

PAYEE_VARIANTS = [
    "CARD PAYMENT MOSSY OAK CAFÉ",
    "Mossy Oak Café",
    "mossy oak café",
    " Mossy Oak  Café\t",
    "Mossy-Oak Café #12 #7",
    "Mossy Oak Café #601, Ltd.",
    "Mossy Oak Café , Ltd. #3",
    "card payment card payment Mossy Oak Café, Ltd., Ltd.",
    "POS MOSSY OAK CAFE",
    "SQ *Mossy Oak Café",
    "Mossy Oak Café 00412",
    "Mossy Oak Café Corporation",
    "Mossy Oak Cafe\u0301",
    "Mossy Oak Café" + ", Ltd." * 5,
    "Mossy Oak Café trading as " + "Acorn " * 2000,
]
DISTINCT_PAYEES = [
    "Mossy Oaks Café",
    "Mossy Oak Fuel",
    "Studio 54",
    "Studio 55",
    "Ltd",
    "#1",
    "#2",
    "Card Payment",
    "☕",
    "★",
]
DISTINCT_PAYEES += [
    "Post Office",
    "T Office",
    "Expo 2000",
    "Expo 2020",
    "Tele Co-op",
    "Tele",
]


def test_merges_name_variants_and_keeps_distinct_payees_separate(books, run):
    variant_ids = [books.payee(name) for name in PAYEE_VARIANTS]
    distinct_ids = [
        1,
        *(books.payee(name) for name in (*DISTINCT_PAYEES, "", "", " ", None, None)),
    ]
    books.book()
    distinct_ids.append(books.payee("Mossy Oak Café"))
    groups = index_by_key(
        run(merge_payee_variants), "payee_id", "group_id", "variants", "merged_name"
    )
    assert {groups[payee_id] for payee_id in variant_ids} == {
        (variant_ids[0], len(variant_ids), "Mossy Oak Café")
    }
    assert [groups[payee_id][:2] for payee_id in distinct_ids] == [
        (payee_id, 1) for payee_id in distinct_ids
    ]


def test_subscription_split_across_name_variants_is_detected_after_merging(books, run):
    for month, name in enumerate(PAYEE_VARIANTS[:3], 1):
        books.entry(
            f"2026-0{month}-10",
            -8,
            payee_id=books.payee(name, deletion_count=month - 1),
        )
    assert run(recurring_charges) == []
    for job in (recurring_charges, top_payees):
        assert index_by_key(run(job, merge_payees=True), "payee", "charges") == {
            "Mossy Oak Café": 3
        }
