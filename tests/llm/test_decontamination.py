"""Test benchmark contamination detection. All questions and names are synthetic."""

import random

import pytest

from tests.llm.corpus import (
    make_documents,
    make_df,
    normalize_rows,
    prose,
    sorted_rows,
    with_edge_case_rows,
)
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import find_contamination
from tillhouse.session import settings

TRIP_TEMPLATE = (
    "{a} drives {x} {far} in {y} {long} and then meets {b} at the old station. If {b} had "
    "driven the same {x} {far} twice as fast as {a}, how long would the trip have taken?"
)
ORIGINAL_VALUES = {
    "a": "Mira",
    "b": "Tobin",
    "x": "120",
    "y": "3",
    "far": "km",
    "long": "hours",
}
ALTERNATE_VALUES = {
    "a": "Odile",
    "b": "Kasper",
    "x": "1,450.5",
    "y": "nine",
    "far": "miles",
    "long": "days",
}
SWAP_TEMPLATE = (
    "{} hands {} apples over to {} and later {} hands {} apples back to {} again."
)
GIFT_TEMPLATE = "{} shares {} 6 pears with {} cousin and then {} eats what {} cousin leaves for {} today."
WALK_TEMPLATE = (
    "The walk up takes {} and the walk down takes {} so how long is the round trip?"
)
SPELLED_NUMBER = "two hundred and forty-one"
SERIES = "2 3 5 7 11 13 17 19 23 29 31 37 41 43 and next"
PASSAGE = prose(random.Random(6), 40)
ITEMS = [
    (1, TRIP_TEMPLATE.format(**ORIGINAL_VALUES)),
    (2, SWAP_TEMPLATE.format("Ann", 4, "Bob", "Bob", 4, "Ann")),
    (3, PASSAGE),
    (4, PASSAGE),
    (5, SERIES),
    (6, "why do wombats dig sideways"),
    (7, "Yes."),
    (8, None),
    (9, ""),
    (10, GIFT_TEMPLATE.format("Tobin", "his", "his", "he", "his", "him")),
    (11, WALK_TEMPLATE.format("3 hours", "2 hours")),
    (None, "an item that nobody gave a number still has to be found in the corpus"),
]
CLEAN = (False, None, False)
CASES = {
    "verbatim": (TRIP_TEMPLATE.format(**ORIGINAL_VALUES), (True, 1, False)),
    "upper case": (
        TRIP_TEMPLATE.format(**ORIGINAL_VALUES).upper().replace(" ", "!! "),
        (True, 1, False),
    ),
    "lower case, other lines": (
        TRIP_TEMPLATE.format(**ORIGINAL_VALUES).lower().replace(" ", "\n"),
        (True, 1, False),
    ),
    "title case": (TRIP_TEMPLATE.format(**ORIGINAL_VALUES).title(), (True, 1, False)),
    "numbers of several words": (
        SWAP_TEMPLATE.format("Cy", SPELLED_NUMBER, "Di", "Di", SPELLED_NUMBER, "Cy"),
        (True, 2, True),
    ),
    "figures with a scale": (
        WALK_TEMPLATE.format("1.5 million years", "sixty six years"),
        (True, 11, True),
    ),
    "words that begin like numbers": (
        WALK_TEMPLATE.format("sixtyish days", "tenuous days"),
        CLEAN,
    ),
    "other values": (TRIP_TEMPLATE.format(**ALTERNATE_VALUES), (True, 1, True)),
    "consistent slots": (
        SWAP_TEMPLATE.format("Cy", 7, "Di", "Di", 7, "Cy"),
        (True, 2, True),
    ),
    "a name replaced in two ways": (
        SWAP_TEMPLATE.format("Cy", 7, "Di", "Ed", 7, "Cy"),
        CLEAN,
    ),
    "two names made one": (SWAP_TEMPLATE.format("Cy", 7, "Cy", "Cy", 7, "Cy"), CLEAN),
    "a number replaced in two ways": (
        SWAP_TEMPLATE.format("Cy", 7, "Di", "Di", 8, "Cy"),
        CLEAN,
    ),
    "slots of other types": (SWAP_TEMPLATE.format(1, "Cy", 2, 2, "Cy", 1), CLEAN),
    "other pronouns": (
        GIFT_TEMPLATE.format("Mira", "her", "her", "she", "her", "her"),
        (True, 10, True),
    ),
    "other words for pronouns": (
        GIFT_TEMPLATE.format("Mira", "the", "a", "nobody", "a", "us"),
        CLEAN,
    ),
    "a unit in the singular": (
        WALK_TEMPLATE.format("4 days", "1 day"),
        (True, 11, True),
    ),
    "a unit replaced in two ways": (WALK_TEMPLATE.format("4 days", "5 weeks"), CLEAN),
    "thirteen words": (" ".join(PASSAGE.split()[5:18]), (True, 3, False)),
    "twelve words": (" ".join(PASSAGE.split()[5:17]), CLEAN),
    "words put in": (
        " ".join([*PASSAGE.split()[:9], "um", *PASSAGE.split()[9:18]]),
        (True, 3, False),
    ),
    "the same numbers": (SERIES, (True, 5, False)),
    "any other numbers": (" ".join(map(str, range(100, 140))) + " and next", CLEAN),
    "a short item": ("why do wombats dig sideways", (True, 6, False)),
    "too short to tell": ("Yes.", CLEAN),
    "an item without id": (ITEMS[-1][1], (True, None, False)),
}


def make_benchmark(spark, items=ITEMS):
    return make_df(
        spark, [(*item, 0) for item in items], "item_id long, text string, key int"
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1m"])
def test_flags_only_contaminated_documents(spark, broadcast_bytes):
    rng = random.Random(7)
    texts = [
        f"{prose(rng, 30)} xx {text} xx {prose(rng, 30)}" for text, _ in CASES.values()
    ]
    rows = with_edge_case_rows(
        [*enumerate(texts), (100, f"{prose(rng, 100_000)} {PASSAGE} {'1.' * 50_000}")]
    )
    expected_by_id = dict(enumerate(expected for _, expected in CASES.values())) | {
        100: (True, 3, False)
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        result = find_contamination(make_documents(spark, rows), make_benchmark(spark))
        actual = sorted_rows(
            result, "doc_id", "contaminated", "item_id", "reparameterised", "words"
        )
    assert actual == [
        (i, *expected_by_id.get(i, CLEAN), "extra")
        for i, _ in sorted(normalize_rows(rows))
    ]


def test_reports_longest_match_and_breaks_ties_by_smallest_id(spark):
    rng = random.Random(8)
    items = [(30, prose(rng, 20)), (20, prose(rng, 20)), (10, prose(rng, 15))]
    rows = [(1, " xx ".join(text for _, text in items * 2))] * 2
    result = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items)
    )
    assert (
        sorted_rows(result, "n_items", "item_id", "matched_words") == [(3, 20, 20)] * 2
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_shared_boilerplate_is_compared_once(spark, monkeypatch):
    rng = random.Random(9)
    match_counts = []
    original_coverage = decontamination._coverage

    def coverage_spy(matches):
        match_counts.append(matches.count())
        return original_coverage(matches)

    monkeypatch.setattr(decontamination, "_coverage", coverage_spy)
    preamble = prose(rng, 14)
    items = [(item_id, f"{preamble} {prose(rng, 10)}") for item_id in range(50)]
    rows = [
        (n, f"{prose(rng, n)} xx {preamble} xx {prose(rng, 5)}") for n in range(200)
    ]
    docs = make_documents(spark, [*rows, (200, items[7][1])])
    result = find_contamination(docs, make_benchmark(spark, items))
    assert sorted_rows(result, "doc_id", "n_items", "item_id", "matched_words") == [
        *((n, 50, 0, 14) for n in range(200)),
        (200, 50, 7, 24),
    ]
    assert match_counts[0] < 20 * len(items)


def test_empty_tables(spark):
    assert (
        find_contamination(make_documents(spark, []), make_benchmark(spark)).collect()
        == []
    )
    result = find_contamination(
        make_documents(spark, [(1, PASSAGE)]), make_benchmark(spark, [])
    )
    assert sorted_rows(result, "doc_id", "contaminated", "n_items") == [(1, False, 0)]
