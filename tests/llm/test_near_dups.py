"""Near duplicates against a comparison of all pairs, on made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm.near_dups import _sets, band_values, near_duplicates, partners, table_sizes


def all_pairs(rows, size, percent):
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split(" ") if text and text.strip() else []
        sets[key] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_same_groups_as_all_pairs(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE"), (4, "two words")]
    for _ in range(12):
        text = rng.choices(words, k=120)
        for _ in range(rng.randint(1, 12)):  # copies of copies, so that some groups are chains
            text = list(text)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows), " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' component", "1 n")
    for size, percent in ((3, 85), (5, 80)):
        got = near_duplicates(docs, size, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == all_pairs(rows, size, percent)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (9, "a b c d")], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates(docs).collect()] == [7, 7, 7]
    assert near_duplicates(docs.where("false")).count() == 0


def test_rows_without_a_key_link_nothing(spark):
    text = " ".join(map(str, range(100)))
    docs = spark.createDataFrame([(None, text), (3, text), (4, f"{text} end"), (None, "other")], "doc_id long, text string")
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {(None, 3, False), (3, 3, True), (4, 3, False), (None, None, True)}


@pytest.mark.parametrize("percent", [60, 80, 85])
def test_sets_at_the_bound_share_a_table_key(percent):
    rng, ends = np.random.default_rng(3), np.array(partners(table_sizes(percent)[0]))
    missed = 0
    for _ in range(10_000):
        found = rng.integers(0, 1 << 64, 200, np.uint64)
        lacking = 100 - percent  # of 200 in both, so they share ``percent`` of all
        same = band_values(found[lacking:], percent) == band_values(found[:-lacking], percent)
        missed += not same[ends].all(axis=1).any()
    assert missed <= 1


class Task:
    """Takes a step's function over Arrow batches instead of running it, as one task would get it."""

    def mapInArrow(self, run, schema):
        return run


def test_long_texts_are_worked_on_in_small_pieces():
    texts = [f"{i} " + "word " * 20_000 for i in range(200)] + [None, ""]  # 20 MB
    batch = pa.RecordBatch.from_pydict({"id": list(range(202)), "text": texts})
    parts = list(_sets(Task(), 5, 80)(iter([batch])))
    assert [i for p in parts for i in p["id"].to_pylist()] == list(range(202))
    assert max(map(len, parts)) <= 41
