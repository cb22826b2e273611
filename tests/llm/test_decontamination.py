"""Test that decontamination flags only copies and consistent re-parameterisations of benchmark items."""

import random
import re
from functools import partial

import pytest

from emberfit.llm import decontamination, jobs
from emberfit.llm.decontamination import (
    MatchConfig,
    benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from emberfit.operators import joins
from emberfit.sources.tables import literal_table
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import made_up

# All questions are synthetic.
QUESTION_TEMPLATE = (
    "{0} carries {3} {5} of flour to the market and then {1} buys {4} {5} of it at the stall. "
    "How much flour does {2} bring home in the evening?"
)
ITEM = QUESTION_TEMPLATE.format("Maria", "Tom", "Maria", 12, 5, "kg")
SHORT_ITEM = "Name the longest river of Peru."
LIST_ITEM = "Continue: 1, 1, 2, 3, 5, 8, 13, 21, 34, 55"

# Maps each variation of an item to (text, expected item id, whether it is re-parameterised).
CASES = {
    "copied": (ITEM, 1, False),
    "shouted": (ITEM.upper(), 1, False),
    "in title case": (ITEM.title(), 1, False),
    "reflowed": (ITEM.lower().replace(" ", " \n").replace(".", ""), 1, False),
    "quoted in part": (" ".join(ITEM.split()[6:20]), 1, False),
    "new values": (
        QUESTION_TEMPLATE.format("Zoë", "Ali", "Zoë", "1,250.5", "seven", "pounds"),
        1,
        True,
    ),
    "one name became two": (
        QUESTION_TEMPLATE.format("Zoë", "Ali", "Ben", 9, 4, "kg"),
        None,
        False,
    ),
    "two names became one": (
        QUESTION_TEMPLATE.format("Ali", "Ali", "Ali", 9, 4, "kg"),
        None,
        False,
    ),
    "a name for a number": (
        QUESTION_TEMPLATE.format("Zoë", "7", "Zoë", "Ben", "Kim", "kg")[:90],
        None,
        False,
    ),
    "a shared phrase": ("of flour to the market and then Tom buys", None, False),
    "short item": (SHORT_ITEM.replace("Peru", "Chad"), 2, True),
    "list of numbers": (LIST_ITEM, 3, False),
    "other numbers": ("Continue: 2, 2, 4, 6, 10, 16, 26, 42, 68, 110", None, False),
}
CASE_ROWS = [
    (n, f"{made_up.generate_text(9, n)} {case[0]} {made_up.generate_text(n % 3, n)}")
    for n, case in enumerate(CASES.values())
]


@pytest.fixture
def benchmark(spark):
    items = [
        (1, ITEM),
        (1, ITEM),
        (2, SHORT_ITEM),
        (3, LIST_ITEM),
        (4, None),
        (5, ""),
        (6, "one"),
        (None, "Two Words"),
    ]
    return literal_table(spark, items, "item_id bigint, text string").selectExpr(
        "*", "0 AS key", "0 AS doc_id"
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_report_classifies_known_cases(spark, benchmark, broadcast_bytes, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "join_lookup",
        partial(joins.join_lookup, broadcast_bytes=broadcast_bytes),
    )
    report = contamination_report(
        made_up.make_documents_df(spark, CASE_ROWS), benchmark
    )
    actual = collect_rows(
        report.orderBy("doc_id").select(
            "contaminated", "n_items", "item_id", "reparameterised"
        )
    )
    assert dict(zip(CASES, actual)) == {
        name: (bool(item_id), int(bool(item_id)), item_id, reparameterised)
        for name, (_, item_id, reparameterised) in CASES.items()
    }


def test_detects_reparameterised_questions_with_many_quantities(spark):
    race_template = (
        "{} runs {} km in {} minutes and {} runs {} {} in {} minutes. Who is faster?"
    )
    sum_template = "Add {} hours {} minutes {} seconds to {} hours {} minutes {} seconds and simplify."
    items = [
        (1, race_template.format("Tom", 5, 30, "Anna", 8, "km", 50)),
        (2, sum_template.format(2, 30, 15, 3, 45, 50)),
    ]
    rows = [
        (1, race_template.format("Ben", 6, 40, "Mia", 9, "km", 55)),
        (2, sum_template.format(4, 10, 25, 7, 35, 20)),
        (3, race_template.format("Ben", 6, 40, "Ben", 9, "km", 55)),
        (4, race_template.format("Ben", 6, 40, "Mia", 9, "miles", 55)),
        (5, "From 4 hours 10 minutes 25 seconds to 7 hours 35 minutes 20 seconds."),
    ]
    benchmark = literal_table(spark, items, "item_id bigint, text string")
    expected = [(n, True, 1, n, 1.0, True) for n in (1, 2)] + [
        (n, False, 0, None, 0.0, False) for n in (3, 4, 5)
    ]
    assert_same_rows(
        contamination_report(made_up.make_documents_df(spark, rows), benchmark),
        expected,
    )


def test_detects_embedded_questions_in_unspaced_scripts(spark):
    items = [
        "秘鲁最长的河流是哪一条？",
        "ペルーで一番長い川は何ですか",
        "แม่น้ำสายใดยาวที่สุดในเปรู",
        "用Python求12个数的和",
    ]
    rows = [(n, f"请回答{item}谢谢") for n, item in enumerate(items)]
    rows += [(4, items[3].replace("12", "30")), (5, "秘鲁最长的海岸在哪里？")]
    benchmark = literal_table(
        spark, list(enumerate(items)), "item_id bigint, text string"
    )
    expected = [(n, True, 1, n, 1.0, False) for n in range(4)]
    expected += [(4, True, 1, 3, 1.0, True), (5, False, 0, None, 0.0, False)]
    assert_same_rows(
        contamination_report(made_up.make_documents_df(spark, rows), benchmark),
        expected,
    )


def test_max_conflicts_allows_inconsistent_slot(spark, benchmark):
    docs = made_up.make_documents_df(spark, [(1, CASES["one name became two"][0])])
    report = contamination_report(docs, benchmark, MatchConfig(max_conflicts=1))
    assert_same_rows(report, [(1, True, 1, 1, 1.0, True)])


def test_detects_long_exact_match_despite_inconsistent_slot(spark, benchmark):
    inconsistent_text = QUESTION_TEMPLATE.format("Maria", "Tom", "Ben", 12, 5, "kg")
    docs = made_up.make_documents_df(
        spark, [(1, inconsistent_text), (2, inconsistent_text.partition("Ben")[0])]
    )
    assert_same_rows(
        contamination_report(docs, benchmark),
        [(n, True, 1, 1, 24 / 30, False) for n in (1, 2)],
    )


def test_phrase_shared_by_items_and_documents_is_aligned_once(spark):
    preamble = made_up.generate_text(15, 7000)
    items = [
        (n, f"{preamble} {made_up.generate_text(15, 7001 + n)}") for n in range(30)
    ]
    benchmark = literal_table(spark, items, "item_id bigint, text string")
    rows = [
        (n, f"{made_up.generate_text(n, n)} begin {preamble} end") for n in range(50)
    ] + [(50, items[7][1])]
    docs = made_up.make_documents_df(spark, rows)
    candidate_docs, matches = decontamination._find_quotations(
        docs, benchmark, MatchConfig()
    )
    assert (candidate_docs.count(), matches.count()) == (len(rows), 3)
    report = contamination_report(docs, benchmark).select(
        "doc_id", "n_items", "item_id", "coverage"
    )
    assert_same_rows(report, [(n, 30, 0, 0.5) for n in range(50)] + [(50, 30, 7, 1.0)])


def test_parameterised_boilerplate_matches_items_as_one_equivalence_class(spark):
    boilerplate = "Answer the following question in at most {} words and explain every step of your reasoning."
    items = [
        (n, f"{boilerplate.format(n)} {made_up.generate_text(15 + n % 3, 7001 + n)}")
        for n in range(100)
    ]
    docs = made_up.make_documents_df(
        spark, [(n, boilerplate.format(n)) for n in range(200)]
    )
    benchmark = literal_table(spark, items, "item_id bigint, text string")
    matches = (
        benchmark_matches(docs, benchmark)
        .groupBy("doc_id")
        .agg({"*": "count", "n_items": "sum"})
    )
    expected = [(n, 1 + (n < 100), 100) for n in range(200)]
    assert_same_rows(matches.select("doc_id", "count(1)", "sum(n_items)"), expected)


def test_detects_short_items_and_ignores_common_prefixes(spark):
    items = [
        "Which of the following is an example of a renewable energy source?",
        "Who is Barack Hussein Obama?",
        "Define the word serendipity.",
        "Photosynthesis",
    ]
    cases = [
        ("Say which of the following is an example of irony in the play.", None),
        ("We asked who is Chief Executive Officer there.", None),
        ("We asked who is Barack Hussein Obama, again.", 1),
        ("Homework: define the word serendipity by Monday.", 2),
        ("Photosynthesis feeds the plant.", None),
        ("PHOTOSYNTHESIS!", 3),
    ]
    docs = made_up.make_documents_df(
        spark, [(n, text) for n, (text, _) in enumerate(cases)]
    )
    report = contamination_report(
        docs,
        literal_table(spark, list(enumerate(items)), "item_id bigint, text string"),
    )
    assert_same_rows(
        report.select("doc_id", "item_id"),
        [(n, item_id) for n, (_, item_id) in enumerate(cases)],
    )


VALUES = {
    "name": ["Ann", "Bob", "Cem", "Dia", "Eli"],
    "number": list("23456789"),
    "unit": ["kg", "km", "ml", "oz"],
}
KINDS = {value: kind for kind, values in VALUES.items() for value in values}


def fill_template(template_seed: int, value_seed: int, slips: bool = False) -> str:
    """Generate a question with random slot values. With ``slips``, resample the value at every occurrence."""
    template_rng = random.Random(template_seed)
    value_rng = random.Random(value_seed)
    values = {kind: value_rng.sample(choices, 2) for kind, choices in VALUES.items()}
    words = [
        f"{word}x"
        for word in made_up.generate_text(
            template_rng.randint(6, 30), template_seed
        ).split()
    ]
    for pos in template_rng.sample(range(len(words)), len(words) // 3):
        kind, value_index = template_rng.choice(list(VALUES)), template_rng.randrange(2)
        words[pos] = (
            value_rng.choice(VALUES[kind]) if slips else values[kind][value_index]
        )
    return " ".join(words)


def reference_contains_item(text: str, item: str) -> bool:
    """Check whether the text contains the item by comparing sliding windows at every offset."""
    doc_words = text.split()
    item_words = item.split()
    matched = set()
    width = min(len(item_words), 8)
    for offset in range(-len(item_words), len(doc_words)):
        pairs = {
            pos: (word, doc_words[pos + offset])
            for pos, word in enumerate(item_words)
            if 0 <= pos + offset < len(doc_words)
        }
        aligned = {
            pos
            for pos, pair in pairs.items()
            if len({KINDS.get(word, word) for word in pair}) == 1
        }
        windows = [
            set(range(start, start + width))
            for start in aligned
            if aligned.issuperset(range(start, start + width))
        ]
        covered = set().union(*windows)
        exact = set().union(
            *(
                window
                for window in windows
                if all(len(set(pairs[pos])) == 1 for pos in window)
            )
        )
        bindings = {pairs[pos] for pos in covered if item_words[pos] in KINDS}
        names = [new for old, new in bindings if KINDS[old] == "name"]
        if len(dict(bindings)) == len(bindings) and len(set(names)) == len(names):
            matched |= (
                covered
                if sum(item_words[pos] not in KINDS for pos in covered) >= 2
                else exact
            )
        elif any(exact.issuperset(range(start, start + 13)) for start in exact):
            matched |= exact
    return len(matched) >= min(13, 0.9 * len(item_words))


@pytest.mark.parametrize("few_items", [2, 100], ids=["in classes", "singly"])
def test_random_reparameterisations_match_reference_aligner(
    spark, monkeypatch, few_items
):
    monkeypatch.setattr(decontamination, "_FEW_ITEMS", few_items)
    items = [
        fill_template(template_seed, 10 * template_seed + variant)
        for template_seed in range(20)
        for variant in range(1 + template_seed % 4)
    ]
    reparameterised = [fill_template(n % 20, 1000 + n) for n in range(60)]
    borderline = [fill_template(n % 20, n, slips=True) for n in range(60)] + [
        text[len(text) // 3 :] for text in reparameterised[:20]
    ]
    unrelated = [fill_template(100 + n, n) for n in range(40)]
    texts = [f"beginx {text} endx" for text in reparameterised + borderline + unrelated]
    benchmark = literal_table(
        spark, list(enumerate(items)), "item_id bigint, text string"
    )
    report = contamination_report(
        made_up.make_documents_df(spark, list(enumerate(texts))), benchmark
    )
    match_counts = [
        n for _, n in sorted(collect_rows(report.select("doc_id", "n_items")))
    ]
    assert match_counts == [
        sum(reference_contains_item(text, item) for item in items) for text in texts
    ]
    assert (
        all(match_counts[:60])
        and 0 in match_counts[60:120]
        and not any(match_counts[-40:])
    )


def test_lists_all_matching_items_per_document(spark, benchmark):
    two_item_text = f"{CASES['new values'][0]} {SHORT_ITEM}"
    matches = benchmark_matches(
        made_up.make_documents_df(
            spark, [(1, two_item_text), (1, two_item_text), (2, ITEM)]
        ),
        benchmark,
    )
    assert_same_rows(
        matches.drop("digest"),
        [(1, 1, 1.0, True, 1), (1, 2, 1.0, False, 1), (2, 1, 1.0, False, 1)],
    )


def test_drops_only_contaminated_rows(spark, benchmark, rows):
    contaminated_rows = (
        [
            (None, ITEM),
            (5, ITEM),
            (7, f"{made_up.generate_text(20_000, 0)} {ITEM}"),
            (8, ITEM),
            (8, ITEM),
        ]
        if rows
        else []
    )
    docs = made_up.make_documents_df(spark, rows + contaminated_rows)
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("doc_id", "text"),
        [row for row in rows if row[1] not in ("one", "Two Words")],
    )


def test_empty_benchmark_flags_no_documents(docs, rows, benchmark):
    report = contamination_report(docs, benchmark.where("false"))
    assert_same_rows(
        report, [(doc_id, False, 0, None, 0.0, False) for doc_id, _ in rows]
    )


def test_job_detects_sample_contamination_without_python_udfs(
    spark, sample_dir, sample_rows
):
    def normalise(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalise(text)
        for (text,) in made_up.read_rows(sample_dir, "benchmark", "text")
    ]
    expected = [
        (doc_id, any(map(normalise(text).__contains__, items)))
        for doc_id, text in sample_rows
    ]
    report = jobs.find_benchmark_leaks(spark, sample_dir)
    assert any(contaminated for _, contaminated in expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(report)
    )
    assert_same_rows(report.select("doc_id", "contaminated"), expected)
