"""Mixes of made-up documents: targets, repeats and reruns."""

from collections import Counter

from ledgerlake.llm import mixing


def test_mix(spark):
    rows = [(i, "w " * (i % 97), None if i % 7 == 0 else f"s{i % 5}") for i in range(600)]
    rows += [(1000, "tiny source", "tiny"), (1001, None, "s1"), (1002, "", "none"), (1003, "long " * 9000, "s2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 size", "2 place")
    got = mixing.words_taken(docs, (5, 2, 1)).collect()
    assert {r.doc_id: r.size for r in got} == {k: len((t or "").split()) for k, t, _ in rows}
    source = {k: s for k, _, s in rows}
    taken, targets = Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size and r.target <= 3 * r.source_size
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert abs(sum(targets.values()) - sum(r.size for r in got)) < 1e-6 and targets["tiny"] == 6
    again = mixing.words_taken(docs.repartition(3), (5, 2, 1)).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in got}
    mixed = mixing.mixed_documents(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
    assert {k: n for k, n in words.items() if n} == {r.doc_id: r.taken for r in got if r.taken}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, None, "a")], "doc_id long, text string, source string")
    assert [r.taken for r in mixing.words_taken(docs, (5, 2, 1)).collect()] == [0, 0]
    assert mixing.words_taken(docs.where("false"), (5, 2, 1)).count() == 0
