"""The filter audit against a plain run of every order, with texts whose smallest id comes last."""

import re
from itertools import permutations

from ledgerlake.llm import filter_audit

LONG = " ".join(f"w{i}" for i in range(60))


def plain(docs, labels):
    """Apply the filters one after another, in every order."""
    quality = {i: (q, t) for i, q, t in labels}
    texts = [(i if i is not None else 2**63, text or "", source or "") for i, text, source in docs]
    failures = []
    for i, text, _ in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failures.append({
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": any(j < i and other == text for j, other, _ in texts),
        })
    out, taken = {}, {}
    for order in map("".join, permutations("ABCDE")):
        for part in {s for _, _, s in texts}:
            left = [n for n, (_, _, s) in enumerate(texts) if s == part]
            everyone = list(left)
            for step, letter in enumerate(order, 1):
                removed = [n for n in left if failures[n][letter]]
                gone = [n for n in everyone if n not in left and failures[n][letter]]
                left = [n for n in left if n not in removed]
                label = lambda at: sum(quality.get(texts[n][0], (0, 0))[at] == 1 for n in removed)
                alone = sum([f for f in "ABCDE" if failures[n][f]] == [letter] for n in everyone)
                out[part, order, step] = [len(left), len(removed), len(gone), alone, label(0), label(1)]
                taken[part, letter] = taken.get((part, letter), 0) + len(removed)
    return {(part, order, step, *row, taken[part, order[step - 1]]) for (part, order, step), row in out.items()}


def test_every_order_equals_a_plain_run(spark, tmp_path):
    files = [
        [(9, LONG, "web"), (8, "few words", "web"), (7, None, "books"), (6, LONG.upper(), "web"), (10, LONG, "books")],
        [(5, LONG, "books"), (4, "", None), (3, f"{LONG} #", "web"), (None, LONG, "web"), (None, "none", None), (None, "none", None)],
        [(2, LONG, "web"), (2, LONG, "web"), (1, "few words", "books"), (11, "a b " * 40, "web"), (12, f"{LONG} #", "books")],
    ]
    for rows in files:  # the stream takes them one by one, larger ids first
        spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 id").coalesce(1).write.mode("append").parquet(f"{tmp_path}/docs")
    labels = [(9, 1, 0), (2, 1, 1), (3, None, 1), (8, 0, 0), (5, 1, None)]
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    counts = filter_audit.count_failures(spark, f"{tmp_path}/docs", marked, files_per_batch=1)
    assert {tuple(r) for r in filter_audit.interactions(counts).collect()} == plain([r for f in files for r in f], labels)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/none")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.interactions(filter_audit.count_failures(spark, f"{tmp_path}/none", labels)).collect() == []
