"""Column rules and table operators on small inputs built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import codes
from ledgerlake.functions.amounts import imputed_amounts, imputed_amounts_as_written, repaired_amounts
from ledgerlake.functions.dates import compact_to_date, format_compact_as_dmy, is_invalid_compact_date
from ledgerlake.operators.quality import present_per_key, with_key_count
from ledgerlake.operators.ranking import latest_per_key, number_rows
from ledgerlake.plans import silver

# (amount, quantity, price) -> repaired by the main load, filled by the alternate load as written
AMOUNT_CASES = [
    ((50, 2, 25), (50, 2, 25), (50, 2, 25)),
    ((None, 2, 25), (50, 2, 25), (50, 2, 25)),
    ((40, 2, 25), (50, 2, 25), (40, 2, 25)),
    ((50, 2, None), (50, 2, 25), (50, 2, 100)),
    ((50, 2, -25), (50, 2, 25), (50, 2, -25)),
    ((50, 2, 0), (0, 2, 25), (50, 2, 0)),
    ((7, 2, None), (7, 2, 3), (7, 2, 14)),
    ((-7, 2, None), (None, 2, -3), (-7, 2, -14)),
    ((None, 2, -25), (50, 2, None), (-50, 2, -25)),
    ((50, 0, None), (50, 0, None), (50, 0, 0)),
    ((50, None, 25), (50, None, 25), (50, None, 25)),
    ((None, 2, None), (None, 2, None), (None, 2, None)),
]


def test_amount_rules(spark):
    df = spark.createDataFrame([c[0] for c in AMOUNT_CASES], "s INT, q INT, p INT")
    s, q, p = F.col("s"), F.col("q"), F.col("p")
    a_amount, a_price = repaired_amounts(s, q, p)
    b_price, b_amount = imputed_amounts_as_written(s, q, p)
    rows = df.select(a_amount.alias("a_s"), q, a_price.alias("a_p"), b_amount.alias("b_s"), b_price.alias("b_p")).collect()
    for (raw, want_a, want_b), r in zip(AMOUNT_CASES, rows):
        assert (r.a_s, r.q, r.a_p) == want_a, raw
        assert (r.b_s, r.q, r.b_p) == want_b, raw


def test_corrected_alternate_amounts_divide(spark):
    df = spark.createDataFrame([(7, 2, None), (-7, 2, None), (50, 0, None)], "s INT, q INT, p INT")
    price, amount = imputed_amounts(F.col("s"), F.col("q"), F.col("p"))
    assert [tuple(r) for r in df.select(amount, price).collect()] == [(7, 3), (-7, -3), (50, None)]


@pytest.mark.parametrize(
    "value,expected,invalid,dmy",
    [
        (20240229, dt.date(2024, 2, 29), False, "29/02/2024"),
        (20230229, None, True, "29/02/2023"),
        (20230431, None, True, "31/04/2023"),
        (21000229, None, True, "29/02/2100"),
        (20000229, dt.date(2000, 2, 29), False, "29/02/2000"),
        (20231301, None, True, "01/13/2023"),
        (0, None, False, "0//0"),
        (1234, None, False, "34//1234"),
        (202401, None, False, "01/01/2024"),
        (-2024010, None, False, "10/40/-202"),
        (None, None, None, None),
    ],
)
def test_compact_dates(spark, value, expected, invalid, dmy):
    row = (
        spark.createDataFrame([(value,)], "d INT")
        .select(
            compact_to_date(F.col("d")).alias("date"),
            is_invalid_compact_date(F.col("d")).alias("invalid"),
            format_compact_as_dmy(F.col("d")).alias("dmy"),
        )
        .first()
    )
    assert row.date == expected
    assert row.invalid == invalid
    assert row.dmy == dmy


@pytest.mark.parametrize(
    "decoder,raw,label",
    [
        (codes.marital_status, " m ", "Married"),
        (codes.alt_marital_status, "M", "Marriage"),
        (codes.crm_gender, "Female", "n/a"),
        (codes.erp_gender, " female ", "Female"),
        (codes.alt_erp_gender, "Female", "Male"),
        (codes.product_line, "S ", "Other Sales"),
        (codes.alt_product_line, "s", "Sport"),
        (codes.country, " Spain ", "Spain"),
        (codes.country, "usa", "United States"),
        (codes.country, "  ", "n/a"),
        (codes.alt_country, "Spain", None),
        (codes.alt_country, " germany", "Germany"),
        (codes.alt_country, None, "n/a"),
    ],
)
def test_code_dictionaries(spark, decoder, raw, label):
    assert spark.createDataFrame([(raw,)], "c STRING").select(decoder(F.col("c"))).first()[0] == label


def test_latest_revision_rules(spark):
    # Made-up customer revisions for the test.
    raw = spark.createDataFrame(
        [
            (1, "CU1", "A", "X", "S", "F", dt.date(2024, 1, 1)),
            (1, "CU1", "B", "X", "S", "F", dt.date(2024, 3, 1)),
            (1, "CU1", "C", "X", "S", "F", None),
            (2, "CU2", "Only", "Undated", "M", "M", None),
            (3, "CU3", "Zed", "Tie", "M", "M", dt.date(2024, 5, 5)),
            (3, "CU3", "Amy", "Tie", "M", "M", dt.date(2024, 5, 5)),
            (None, "CU4", "N", "N", "S", "F", dt.date(2024, 1, 1)),
        ],
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE",
    )
    got = {r.cst_id: r.cst_firstname for r in silver.silver_customers(raw).collect()}
    assert got == {1: "B", 2: "Only", 3: "Amy"}
    newest = latest_per_key(raw, ["cst_id"], [F.col("cst_create_date").desc_nulls_last()], ["cst_firstname"])
    assert newest.filter(F.col("cst_id").isNull()).count() == 1


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_number_rows_is_gap_free_in_order(spark, partitions):
    keys = [(i % 37, i) for i in range(500)] + [(5, 5)] * 40 + [(None, None)] * 3
    df = spark.createDataFrame(keys, "a INT, b INT").repartition(7)
    numbered = number_rows(df, [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()], "n", partitions)
    rows = sorted(numbered.collect(), key=lambda r: r.n)
    assert [r.n for r in rows] == list(range(1, len(keys) + 1))
    as_keys = [(-1 if r.a is None else r.a, -1 if r.b is None else r.b) for r in rows]
    assert as_keys == sorted(as_keys)


def test_key_count_keeps_only_repeated_keys(spark):
    df = spark.createDataFrame([("SO1 ",), ("so1",), ("SO2",), (None,), (None,)], "k STRING")
    from ledgerlake.functions.keys import match_key

    got = with_key_count(df, match_key(F.col("k")), "n", min_count=2).collect()
    assert sorted((r.k, r.n) for r in got) == [("SO1 ", 2), ("so1", 2)]


def test_clean_tables_have_their_declared_schemas(spark):
    from ledgerlake.sources.schemas import BRONZE, SILVER

    for table, build in silver.BUILDERS.items():
        raw = spark.createDataFrame([], BRONZE[table])
        got = [(f.name, f.dataType) for f in build(raw).schema.fields]
        assert got == [(f.name, f.dataType) for f in SILVER[table].fields], table


def test_skew_aware_join_equals_plain_left_join(spark):
    from ledgerlake.operators.joins import hot_keys, skew_aware_left_join

    # Made-up rows: key 7 holds 40% of the left side, NULL keys 20%; the right side repeats key 3.
    left_rows = [(i, 7) for i in range(400)] + [(i, None) for i in range(400, 600)]
    left_rows += [(i, i % 50) for i in range(600, 1000)]
    left = spark.createDataFrame(left_rows, "id INT, k INT")
    right = spark.createDataFrame([(k, f"v{k}") for k in range(0, 40)] + [(3, "again"), (7, "seven-b")], "rk INT, v STRING")
    assert 7 in hot_keys(left, F.col("k"), 0.1)
    got = skew_aware_left_join(left, right, F.col("k"), "rk", hot_share=0.1)
    want = left.join(right, left.k == right.rk, "left").select("id", "k", "v")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_hot_and_missing_keys_spread_over_the_join(spark):
    """With 40% of the rows on one key and 20% without one, no task gets far more than its share."""
    from pyspark.sql import functions as F

    from ledgerlake.operators.joins import skew_aware_left_join

    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")}
    for k, v in zip(old, ("false", "-1", "16")):
        spark.conf.set(k, v)
    try:
        left = spark.range(100_000).select("id", F.when(F.col("id") % 5 < 2, 7).when(F.col("id") % 5 < 4, F.col("id")).alias("key"))
        right = spark.range(100_000).select(F.col("id").alias("rk"), (F.col("id") * 2).alias("twice"))
        joined = skew_aware_left_join(left, right, F.col("key"), "rk")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 100_000 and max(sizes) < 2 * 100_000 / 16
        assert joined.filter("NOT (twice <=> key * 2)").count() == 0
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_missing_keys_count_nothing(spark):
    rows = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id long")
    assert {tuple(r) for r in present_per_key(rows, "id").collect()} == {(1, 2), (2, 1), (None, 0)}
