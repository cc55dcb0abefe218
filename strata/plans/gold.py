"""Star schema: customer and product dimensions and the sales fact.

Dimensions are materialised once per load (their keys come from a global order,
so recomputing them could shift keys); the fact joins two-column projections of
them, broadcast when their measured size allows and shuffle-joined otherwise.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF
from ..functions import codes
from ..operators import cleanse, joins, windows
from ..schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from ..session import materialize
from ..sources.store import Snapshot, run_concurrently
from . import silver


def build_dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Cleaned CRM customers with ERP birth date and country, CRM gender preferred."""
    merged = joins.integrate_sources(customers, "cst_key", [
        (demographics, "cid", {"_erp_gen": "gen", "birthdate": "bdate"}),
        (locations, "cid", {"country": "cntry"}),
    ])
    merged = cleanse.prefer_source(merged, "gender", ["cst_gndr", "_erp_gen"], codes.UNKNOWN)
    named = cleanse.rename_columns(merged, {
        "customer_id": "cst_id", "customer_number": "cst_key", "first_name": "cst_firstname",
        "last_name": "cst_lastname", "country": "country", "marital_status": "cst_marital_status",
        "gender": "gender", "create_date": "cst_create_date", "birthdate": "birthdate",
    })
    keyed = windows.assign_surrogate_keys(named, "customer_key", named.columns)
    return cleanse.conform_schema(keyed, DIM_CUSTOMERS)


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Open product versions with category attributes."""
    current = cleanse.current_rows(products, "prd_end_dt")
    enriched = joins.lookup_attributes(current, "cat_id", categories, "id", {
        "category": "cat", "subcategory": "subcat", "maintenance": "maintenance",
    })
    named = cleanse.rename_columns(enriched, {
        "product_id": "prd_id", "product_number": "prd_key", "category_id": "cat_id", "product_name": "prd_nm",
        "category": "category", "subcategory": "subcategory", "maintenance": "maintenance",
        "cost": "prd_cost", "product_line": "prd_line", "start_date": "prd_start_dt",
    })
    order = ["start_date", "product_number"] + [c for c in named.columns if c not in ("start_date", "product_number")]
    keyed = windows.assign_surrogate_keys(named, "product_key", order)
    return cleanse.conform_schema(keyed, DIM_PRODUCTS)


def build_fact_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
                     product_rows: int | None = None, customer_rows: int | None = None,
                     counted: DataFrame | None = None) -> DataFrame:
    """Sales lines with the current product's and the customer's surrogate keys.

    Frequent products and customers are looked for in ``counted``, by default the lines themselves; a stream of
    lines needs stored ones for that.
    """
    counted = sales if counted is None else counted
    fact = joins.resolve_surrogate_key(sales, "sls_prd_key", dim_products, "product_number", "product_key",
                                       dim_rows=product_rows, text_key=True, counted=counted)
    fact = joins.resolve_surrogate_key(fact, "sls_cust_id", dim_customers, "customer_id", "customer_key",
                                       dim_rows=customer_rows, counted=counted)
    named = cleanse.rename_columns(fact, {
        "order_number": "sls_order_num", "product_key": "product_key", "customer_key": "customer_key",
        "order_date": "sls_order_dt", "ship_date": "sls_ship_dt", "due_date": "sls_due_dt",
        "sales_amount": "sls_sales", "quantity": "sls_quantity", "price": "sls_price",
    })
    return cleanse.conform_schema(named, FACT_SALES)


class Star:
    """Cleaned tables and the star schema of one load, each part built when it is first asked for.

    ``cleaned`` gives the cleaned form of a raw table by its name. Dimensions and fact are
    materialised once, also when several threads ask for them.
    """

    def __init__(self, cleaned: Callable[[str], DataFrame]):
        self._cleaned = cleaned
        self._built: dict[str, DataFrame | int] = {}
        self._locks: dict[str, Lock] = defaultdict(Lock)

    def _once(self, name: str, build: Callable[[], DataFrame | int]):
        with self._locks[name]:
            if name not in self._built:
                self._built[name] = build()
            return self._built[name]

    @property
    def customers(self) -> DataFrame:
        return self._cleaned("crm_cust_info")

    @property
    def products(self) -> DataFrame:
        return self._once("products", lambda: self._cleaned("crm_prd_info"))

    @property
    def sales(self) -> DataFrame:
        return self._cleaned("crm_sales_details")

    @property
    def demographics(self) -> DataFrame:
        return self._cleaned("erp_cust_az12")

    @property
    def locations(self) -> DataFrame:
        return self._cleaned("erp_loc_a101")

    @property
    def categories(self) -> DataFrame:
        return self._cleaned("erp_px_cat_g1v2")

    @property
    def dim_customers(self) -> DataFrame:
        return self._once("dim_customers", lambda: materialize(
            build_dim_customers(self.customers, self.demographics, self.locations)))

    @property
    def dim_products(self) -> DataFrame:
        return self._once("dim_products", lambda: materialize(build_dim_products(self.products, self.categories)))

    @property
    def customer_rows(self) -> int:
        return self._once("customer_rows", lambda: self.dim_customers.count())

    @property
    def product_rows(self) -> int:
        return self._once("product_rows", lambda: self.dim_products.count())

    @property
    def fact_sales(self) -> DataFrame:
        return self._once("fact_sales", self._build_fact)

    def _build_fact(self) -> DataFrame:
        # The two dimensions are independent, so they are built side by side.
        customer_rows, product_rows = run_concurrently([
            ("dim_customers", lambda: self.customer_rows), ("dim_products", lambda: self.product_rows)])
        return materialize(build_fact_sales(self.sales, self.dim_products, self.dim_customers,
                                            product_rows=product_rows, customer_rows=customer_rows))

    def with_customers(self, cols: list[str], how: str = "left") -> DataFrame:
        """Fact rows joined to customer attributes on the surrogate key."""
        side = self.dim_customers.select(F.col("customer_key").alias("_side_key"), *cols)
        return joins.join_dimension(self.fact_sales, "customer_key", side, "_side_key", how, self.customer_rows).drop("_side_key")

    def sales_per_customer(self, cols: list[str], by: dict[str, F.Column] | None = None, how: str = "left") -> DataFrame:
        """``line_count`` and ``total_sales`` per customer and value of ``by``, with customer attributes.

        Lines are added up before the customers are joined, so only one row per customer and value moves.
        """
        totals = self.fact_sales.groupBy("customer_key", *[c.alias(n) for n, c in (by or {}).items()]).agg(
            F.count(F.lit(1)).alias("line_count"), F.sum("sales_amount").alias("total_sales"))
        side = self.dim_customers.select(F.col("customer_key").alias("_side_key"), *cols)
        marked = joins.bounded_broadcast(side, self.customer_rows)
        return totals.join(marked, F.col("customer_key") == F.col("_side_key"), how).drop("_side_key")

    def with_products(self, cols: list[str], how: str = "left") -> DataFrame:
        """Fact rows joined to product attributes on the surrogate key."""
        side = self.dim_products.select(F.col("product_key").alias("_side_key"), *cols)
        return joins.join_dimension(self.fact_sales, "product_key", side, "_side_key", how, self.product_rows).drop("_side_key")


class PublishedStar(Star):
    """The star schema as published, with the cleaned tables of the same snapshot; nothing is rebuilt."""

    def __init__(self, published: Snapshot):
        super().__init__(lambda table: published.read("silver", table))
        for name in ("dim_customers", "dim_products", "fact_sales"):
            self._built[name] = published.read("gold", name)
        self._built["customer_rows"] = published["gold", "dim_customers"].row_count
        self._built["product_rows"] = published["gold", "dim_products"].row_count


def build_star(cleaned: dict[str, DataFrame]) -> Star:
    """The star schema of the six cleaned tables, keyed by raw name."""
    return Star(cleaned.__getitem__)


_LOADS: dict[tuple[str, str, str], tuple[tuple, Star]] = {}


def _delivery(spark: SparkSession, raw_dir: str) -> tuple:
    """What identifies the raw tables' present files: names, sizes and times of change."""
    found = []
    for table in silver.CLEANERS:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{str(raw_dir).rstrip('/')}/{table}.parquet")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path):
            found += sorted((table, f.getPath().getName(), f.getLen(), f.getModificationTime())
                            for f in files.listStatus(path))
    return tuple(found)


def star_schema(spark: SparkSession, raw_dir: str | Snapshot, as_of: str = AS_OF) -> Star:
    """The star schema of the raw tables in ``raw_dir``, kept until one of their files changes.

    Given a snapshot instead of a folder, it is the star schema published there.
    """
    if isinstance(raw_dir, Snapshot):
        return PublishedStar(raw_dir)
    key = (spark.sparkContext.applicationId, str(raw_dir).rstrip("/"), as_of)
    delivery = _delivery(spark, raw_dir)
    known = _LOADS.get(key)
    if known is None or known[0] != delivery:
        known = _LOADS[key] = (delivery, Star(lambda table: silver.cleaned(spark, raw_dir, table, as_of)))
    return known[1]


def _published(df: DataFrame, view: str) -> DataFrame:
    df.createOrReplaceTempView(view)
    return df


def dim_customers(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customer dimension of the load, published as ``dim_customers``."""
    return _published(star_schema(spark, raw_dir, as_of).dim_customers, "dim_customers")


def dim_products(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Product dimension of the load, published as ``dim_products``."""
    return _published(star_schema(spark, raw_dir, as_of).dim_products, "dim_products")


def fact_sales(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Sales fact of the load, published as ``fact_sales``."""
    return _published(star_schema(spark, raw_dir, as_of).fact_sales, "fact_sales")


# Reference SQL (DuckDB dialect) for the star schema over the raw tables.
DIM_CUSTOMERS_BODY_SQL = """
SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
           last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST, gender NULLS FIRST,
           create_date NULLS FIRST, birthdate NULLS FIRST) AS customer_key, *
FROM (SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
             c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
             CASE WHEN lower(c.cst_gndr) <> 'n/a' THEN c.cst_gndr
                  WHEN lower(d.gen) <> 'n/a' THEN d.gen ELSE 'n/a' END AS gender,
             c.cst_create_date AS create_date, d.bdate AS birthdate
      FROM silver_customers c
      LEFT JOIN silver_demographics d ON lower(rtrim(c.cst_key)) = lower(rtrim(d.cid))
      LEFT JOIN silver_locations l ON lower(rtrim(c.cst_key)) = lower(rtrim(l.cid))) joined
"""

DIM_PRODUCTS_BODY_SQL = """
SELECT row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
           category_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST,
           maintenance NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST) AS product_key, *
FROM (SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.cat_id AS category_id,
             p.prd_nm AS product_name, g.cat AS category, g.subcat AS subcategory, g.maintenance,
             p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
      FROM silver_products p
      LEFT JOIN silver_categories g ON lower(rtrim(p.cat_id)) = lower(rtrim(g.id))
      WHERE p.prd_end_dt IS NULL) joined
"""

FACT_SALES_BODY_SQL = """
SELECT s.sls_order_num AS order_number, dp.product_key, dc.customer_key, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS ship_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_sales s
LEFT JOIN dim_products dp ON lower(rtrim(s.sls_prd_key)) = lower(rtrim(dp.product_number))
LEFT JOIN dim_customers dc ON s.sls_cust_id = dc.customer_id
"""

# Cleaned tables and the star schema as common table expressions.
STAR_CTES_SQL = f"""
{silver.CLEANED_CTES_SQL},
dim_customers AS ({DIM_CUSTOMERS_BODY_SQL}),
dim_products AS ({DIM_PRODUCTS_BODY_SQL}),
fact_sales AS ({FACT_SALES_BODY_SQL})
"""


def star_sql(select: str) -> str:
    """A query over the star schema (and cleaned tables) of the raw tables, as one statement."""
    return f"WITH {STAR_CTES_SQL}\n{select}"


DIM_CUSTOMERS_SQL = star_sql("SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = star_sql("SELECT * FROM dim_products")
FACT_SALES_SQL = star_sql("SELECT * FROM fact_sales")
