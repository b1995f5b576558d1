from __future__ import annotations

from corpus import DOCUMENT_SCHEMA, documents, make_texts

from feedloom.llm.benchmarks import find_benchmark_items

# Questions made up for the test.
ITEMS = [
    (1, "A farmer named Anna has 12 apples and gives 5 apples to Boris. How many apples does Anna have left after that?"),
    (2, "If a train runs 80 km in 2 hours, how far does it run in 80 minutes at the same speed on the same line?"),
    (3, "Name the largest lake of the land."),
    (4, "Yes"),
    (5, None),
    (None, "an item without an id that nobody can refer to at all"),
]


def found(spark, texts):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    return {(r.doc_id, r.item_id, r.n_changed) for r in find_benchmark_items(documents(spark, texts), items).collect()}


def test_copies_and_changed_questions_are_found(spark):
    filler = " ".join(make_texts()[-1].split()[:200])
    texts = [
        f"{filler}\n{ITEMS[0][1]} {filler}",
        "Intro. A farmer named Olga has 31 apples and gives 7 apples to Peter. How many apples does Olga have left after that?",
        "So. A farmer named Olga has 31 apples and gives 7 apples to Peter. How many apples does Maria have left after that?",
        "Well. If a train runs 90 miles in 3 days, how far does it run in 90 hours at the same speed on the same line?",
        "Name the largest lake of the land.",
        "Yes. Name the largest lake.",
        filler,
        None,
        "",
    ]
    # The third text breaks the correspondence: Anna is Olga first and Maria later.
    assert found(spark, texts) == {(0, 1, 0), (1, 1, 5), (3, 2, 6), (4, 3, 0)}


def test_identical_questions_are_found_anywhere_in_a_sentence_and_if_mostly_numbers(spark):
    # Questions made up for the test.
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "What is 12 + 35 + 48 + 60?")], "item_id long, text string")
    texts = ["quiz What is the capital of France? yes", "so What is 12 + 35 + 48 + 60? well", "What is 13 + 35 + 48 + 60?"]
    rows = find_benchmark_items(documents(spark, texts), items).collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 1, 6, 0), (1, 2, 1, 6, 0)]


def test_values_may_become_equal_and_unchanged_stretches_count(spark):
    # The second text is a copy in which one of two equal numbers was changed.
    long = "the shop sold 40 red lamps on the first day and then it sold many more of them until only 40 were left"
    texts = [ITEMS[0][1].replace("12", "7").replace("5", "7"), long.replace("only 40", "only 41")]
    items = spark.createDataFrame([ITEMS[0], (7, long)], "item_id long, text string")
    rows = find_benchmark_items(documents(spark, texts), items).collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 0, 22, 2), (1, 7, 0, 20, 0)]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCUMENT_SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(docs, items).count() == 0
    assert find_benchmark_items(documents(spark), items).count() == 0
