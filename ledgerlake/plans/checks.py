"""Data-quality checks of the warehouse, and the one-table quality report built from them.

Each check returns its offending rows (empty means pass).  ``violations`` lists
every (check, table) pair the report covers, with that pair's offending rows, so
a load can both count them and keep them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import compact_text_length
from ledgerlake.functions.keys import match_key
from ledgerlake.operators import quality
from ledgerlake.operators.joins import skew_aware_left_join
from ledgerlake.plans.gold import Star
from ledgerlake.session import DEFAULT_AS_OF, as_date

BIRTHDATE_FLOOR = dt.date(1924, 1, 1)
DUE_DATE_RANGE = (19000101, 20500101)


def bad_cost() -> Column:
    return F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)


def ends_before_start() -> Column:
    return F.col("prd_end_dt") < F.col("prd_start_dt")


def ordered_too_late() -> Column:
    order = F.col("sls_order_dt")
    return F.coalesce((order > F.col("sls_ship_dt")) | (order > F.col("sls_due_dt")), F.lit(False))


def bad_due_date() -> Column:
    due, (lo, hi) = F.col("sls_due_dt"), DUE_DATE_RANGE
    return (due <= 0) | (compact_text_length(due) != 8) | (due > hi) | (due < lo)


def bad_amounts() -> Column:
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    missing = s.isNull() | q.isNull() | p.isNull()
    return (s.cast("long") != q.cast("long") * p.cast("long")) | missing | (s <= 0) | (q <= 0) | (p <= 0)


def bad_birthdate(as_of) -> Column:
    return (F.col("bdate") < F.lit(BIRTHDATE_FLOOR)) | (F.col("bdate") > F.lit(as_date(as_of)))


def misses_a_dimension() -> Column:
    return F.col("customer_key").isNull() | F.col("product_key").isNull()


def check_primary_keys(raw: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """Customer and product ids that repeat or are missing, raw and clean."""
    sets = [
        ("bronze", "crm_cust_info", raw["crm_cust_info"], "cst_id"),
        ("silver", "crm_cust_info", clean["crm_cust_info"], "cst_id"),
        ("bronze", "crm_prd_info", raw["crm_prd_info"], "prd_id"),
        ("silver", "crm_prd_info", clean["crm_prd_info"], "prd_id"),
    ]
    parts = [
        quality.repeated_or_missing_keys(df, key).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "key_value", "rows"
        )
        for layer, table, df, key in sets
    ]
    return _union(parts)


def check_untrimmed_values(clean: dict[str, DataFrame]) -> DataFrame:
    """Clean text values that still begin with a space."""
    return _union(
        [
            quality.leading_space_values(
                clean["crm_cust_info"], "crm_cust_info", ["cst_key", "cst_firstname", "cst_lastname"]
            ),
            quality.leading_space_values(clean["crm_prd_info"], "crm_prd_info", ["prd_nm"]),
            quality.leading_space_values(clean["erp_px_cat_g1v2"], "erp_px_cat_g1v2", ["cat", "subcat", "maintenance"]),
        ]
    )


def check_product_cost(clean_products: DataFrame) -> DataFrame:
    """Product versions with a negative or missing cost; zero passes."""
    return clean_products.filter(bad_cost()).select("prd_id", "prd_cost")


def check_product_date_order(clean_products: DataFrame) -> DataFrame:
    """Product versions that end before they start."""
    return clean_products.filter(ends_before_start()).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


def check_sales_date_order(clean_sales: DataFrame) -> DataFrame:
    """Order lines ordered after they were shipped or due."""
    return clean_sales.filter(ordered_too_late()).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt"
    )


def check_bronze_due_dates(raw_sales: DataFrame) -> DataFrame:
    """Raw due dates that are not positive, not 8 digits, or outside the plausible range; 0 shown as NULL."""
    return raw_sales.filter(bad_due_date()).select(F.nullif(F.col("sls_due_dt"), F.lit(0)).alias("sls_due_dt"))


def check_sales_amounts(clean_sales: DataFrame) -> DataFrame:
    """Distinct (amount, quantity, price) triples that are inconsistent, missing or not positive, sorted."""
    triple = ("sls_sales", "sls_quantity", "sls_price")
    return clean_sales.filter(bad_amounts()).select(*triple).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in triple])


def check_birthdates(clean_demographics: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct birth dates before 1924 or after the run date."""
    return clean_demographics.filter(bad_birthdate(as_of)).select("bdate").distinct()


def check_creation_dates(raw_customers: DataFrame) -> DataFrame:
    """Raw creation dates after 2025 or missing, with their row counts."""
    d = F.col("cst_create_date")
    return (
        raw_customers.filter(d.isNull() | (F.year(d) > 2025))
        .groupBy("cst_create_date")
        .agg(quality.count_rows().alias("rows"))
    )


def check_dimension_keys(star: Star) -> DataFrame:
    """Surrogate and natural keys of the two dimensions that repeat."""
    checked = [
        ("dim_customers", star.dim_customers, "customer_key"),
        ("dim_customers", star.dim_customers, "customer_id"),
        ("dim_products", star.dim_products, "product_key"),
        ("dim_products", star.dim_products, "product_number"),
    ]
    return _union(
        [
            quality.repeated_keys(df, key).select(
                F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "key_value", "rows"
            )
            for table, df, key in checked
        ]
    )


def check_erp_ids(clean: dict[str, DataFrame]) -> DataFrame:
    """ERP customer numbers on more than one clean row; distinct_rows tells repeats (1) from conflicts."""
    parts = []
    for table in ("erp_cust_az12", "erp_loc_a101"):
        df = clean[table].drop("dwh_create_date")
        payload = F.struct(*[F.col(c) for c in df.columns])
        parts.append(
            df.groupBy(match_key(F.col("cid")).alias("__cid"))
            .agg(
                F.min("cid").alias("cid"),
                quality.count_rows().alias("rows"),
                F.countDistinct(payload).cast("bigint").alias("distinct_rows"),
            )
            .filter(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), "cid", "rows", "distinct_rows")
        )
    return _union(parts)


def check_fact_references(star: Star) -> DataFrame:
    """Fact lines missing their customer or their product (either, not only both)."""
    return star.fact.filter(misses_a_dimension()).select(
        "order_number",
        "order_date",
        "sales_amount",
        F.col("customer_key").isNull().alias("missing_customer"),
        F.col("product_key").isNull().alias("missing_product"),
    )


def products_without_category(clean: dict[str, DataFrame]) -> DataFrame:
    """Product versions (all of them) whose category id matches no category row."""
    cats = clean["erp_px_cat_g1v2"].select(match_key(F.col("id")).alias("__cat_key"))
    prods = clean["crm_prd_info"]
    return prods.join(cats, match_key(F.col("cat_id")) == F.col("__cat_key"), "left_anti").select(
        "prd_id", "cat_id", "prd_key"
    )


#: Up to so many repeated keys are sent to every task; more of them meet the sales lines in a shuffle.
SENT_KEYS = 500_000


def with_dimension_rows(lines: DataFrame, star: Star, repeated_only: bool = False) -> DataFrame:
    """Sales lines with the number of customer rows (``c``) and product rows (``p``) that each matches, NULL for none.

    A clean line becomes one fact row for each customer row and product row that it matches, so these tell
    how often it is repeated, before and without building the fact.  With ``repeated_only`` a single row
    counts as none; keys with several rows are few as a rule, and then the lines stay where they are.
    """
    def count_matches(lines: DataFrame, dimension: DataFrame, key: Column, name: str, line_key: Column) -> DataFrame:
        rows = dimension.groupBy(key.alias("key")).agg(quality.count_rows().alias(name)).where("key is not null")
        if repeated_only:
            rows = rows.where(F.col(name) > 1)
            if rows.count() <= SENT_KEYS:
                return lines.join(F.broadcast(rows), line_key == F.col("key"), "left").drop("key")
        return skew_aware_left_join(lines, rows, line_key, "key")

    lines = count_matches(lines, star.dim_customers, F.col("customer_id"), "c", F.col("sls_cust_id"))
    return count_matches(lines, star.dim_products, match_key(F.col("product_number")), "p", match_key(F.col("sls_prd_key")))


def check_multiplied_orders(sales: DataFrame, star: Star) -> DataFrame:
    """Orders with more fact rows than clean lines, because customers or products have several dimension rows."""
    lines = with_dimension_rows(sales.select("sls_ord_num", "sls_cust_id", "sls_prd_key", "sls_sales"), star)
    times = F.coalesce("c", F.lit(1)) * F.coalesce("p", F.lit(1))
    return lines.groupBy(F.col("sls_ord_num").alias("order_number")).agg(
        quality.count_rows().alias("clean_lines"),
        F.sum(times).cast("bigint").alias("fact_lines"),
        F.sum("sls_sales").cast("bigint").alias("clean_revenue"),
        F.sum(F.col("sls_sales") * times).cast("bigint").alias("fact_revenue"),
        F.max(F.coalesce("c", F.lit(0))).cast("bigint").alias("customer_rows"),
        F.max(F.coalesce("p", F.lit(0))).cast("bigint").alias("product_rows"),
    ).where("fact_lines > clean_lines")


def customer_source_gaps(clean: dict[str, DataFrame]) -> DataFrame:
    """Customer numbers that at least one of the three customer sources lacks, and where they occur."""
    sources = {"in_crm": ("crm_cust_info", "cst_key"), "in_demographics": ("erp_cust_az12", "cid"), "in_locations": ("erp_loc_a101", "cid")}
    numbers = _union([
        clean[table].select(match_key(F.col(key)).alias("customer_number"), *[F.lit(flag == source).alias(flag) for flag in sources])
        for source, (table, key) in sources.items()
    ])
    found = numbers.where("customer_number is not null").groupBy("customer_number").agg(*[F.bool_or(flag).alias(flag) for flag in sources])
    return found.where(" or ".join(f"not {flag}" for flag in sources))


def violations(
    raw: dict[str, DataFrame], clean: dict[str, DataFrame], star: Star, as_of=DEFAULT_AS_OF
) -> Iterator[tuple[str, str, DataFrame]]:
    """Every (check_name, table_name, offending rows) pair of the quality report, in report order."""
    pk = check_primary_keys(raw, clean)
    for layer, table in (
        ("bronze", "crm_cust_info"),
        ("silver", "crm_cust_info"),
        ("bronze", "crm_prd_info"),
        ("silver", "crm_prd_info"),
    ):
        yield "check_primary_keys", f"{layer}.{table}", pk.filter(
            (F.col("layer") == layer) & (F.col("table_name") == table)
        )
    untrimmed = check_untrimmed_values(clean)
    for table in ("crm_cust_info", "crm_prd_info", "erp_px_cat_g1v2"):
        yield "check_untrimmed_values", table, untrimmed.filter(F.col("table_name") == table)
    yield "check_product_cost", "crm_prd_info", check_product_cost(clean["crm_prd_info"])
    yield "check_product_date_order", "crm_prd_info", check_product_date_order(clean["crm_prd_info"])
    yield "products_without_category", "crm_prd_info", products_without_category(clean)
    yield "check_sales_date_order", "crm_sales_details", check_sales_date_order(clean["crm_sales_details"])
    yield "check_bronze_due_dates", "crm_sales_details", check_bronze_due_dates(raw["crm_sales_details"])
    yield "check_sales_amounts", "crm_sales_details", check_sales_amounts(clean["crm_sales_details"])
    yield "check_birthdates", "erp_cust_az12", check_birthdates(clean["erp_cust_az12"], as_of)
    erp = check_erp_ids(clean)
    for table in ("erp_cust_az12", "erp_loc_a101"):
        yield "check_erp_ids", table, erp.filter(F.col("table_name") == table)
    keys = check_dimension_keys(star)
    for table in ("dim_customers", "dim_products"):
        yield "check_dimension_keys", table, keys.filter(F.col("table_name") == table)
    yield "check_fact_references", "fact_sales", check_fact_references(star)


def row_check_counts(
    raw: dict[str, DataFrame], clean: dict[str, DataFrame], star: Star, as_of=DEFAULT_AS_OF
) -> list[DataFrame]:
    """(check_name, table_name, violations) of every check that looks at single rows, from one aggregation per table."""
    distinct = lambda bad, *columns: F.count_distinct(F.when(bad, F.struct(*columns)))
    per_table = [
        ("crm_prd_info", clean["crm_prd_info"], {
            "check_product_cost": F.count_if(bad_cost()), "check_product_date_order": F.count_if(ends_before_start())}),
        ("crm_sales_details", clean["crm_sales_details"], {
            "check_sales_date_order": F.count_if(ordered_too_late()),
            "check_sales_amounts": distinct(bad_amounts(), "sls_sales", "sls_quantity", "sls_price")}),
        ("crm_sales_details", raw["crm_sales_details"], {"check_bronze_due_dates": F.count_if(bad_due_date())}),
        ("erp_cust_az12", clean["erp_cust_az12"], {"check_birthdates": distinct(bad_birthdate(as_of), "bdate")}),
        ("fact_sales", star.fact, {"check_fact_references": F.count_if(misses_a_dimension())}),
    ]
    return [
        df.agg(*[count.alias(check) for check, count in counts.items()])
        .select(F.inline(F.array(*[F.struct(F.lit(c).alias("check_name"), F.lit(table).alias("table_name"), F.col(c).alias("violations")) for c in counts])))
        for table, df, counts in per_table
    ]


def quality_report(
    raw: dict[str, DataFrame], clean: dict[str, DataFrame], star: Star, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """(check_name, table_name, violations, passed): one row per checked pair, as many violations as offending rows."""
    counted = row_check_counts(raw, clean, star, as_of)
    by_row = {"check_product_cost", "check_product_date_order", "check_sales_date_order", "check_bronze_due_dates",
              "check_sales_amounts", "check_birthdates", "check_fact_references"}
    counted += [
        offending.agg(quality.count_rows().alias("violations")).select(
            F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), "violations"
        )
        for check, table, offending in violations(raw, clean, star, as_of)
        if check not in by_row
    ]
    return _union(counted).withColumn("passed", F.col("violations") == 0)


def _union(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
