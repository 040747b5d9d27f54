"""The warehouse as a set of lazily built DataFrames over six raw tables."""

from __future__ import annotations

import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starwright import schemas
from starwright.operators.surrogate import PublishedKeys
from starwright.plans import gold, silver
from starwright.session import size_shuffles

DEFAULT_AS_OF = datetime.date(2026, 1, 1)


def read_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Reads the six raw tables stored as Parquet under ``source_dir`` with their fixed schemas.

    The session's shuffles are sized for the order lines, the largest of them.
    """
    base = source_dir.rstrip("/")
    raw = {name: spark.read.schema(schema).parquet(f"{base}/{name}.parquet")
           for name, schema in schemas.SOURCES.items()}
    size_shuffles(spark, raw["crm_sales_details"].count())  # Parquet files know their row counts
    return raw


class Warehouse:
    """Raw, cleaned and business layers over one set of raw tables.

    Every layer is a lazy DataFrame except the dimensions, whose surrogate keys
    are fixed once by a checkpoint; the fact and all reports of one
    ``Warehouse`` therefore agree on keys. ``as_of`` is the single date used for
    every clock-dependent rule of a run.
    """

    def __init__(self, raw: dict[str, DataFrame] | None = None, as_of: datetime.date = DEFAULT_AS_OF,
                 cleaned: dict[str, DataFrame] | None = None, published: dict[str, DataFrame] | None = None,
                 keys: dict[str, PublishedKeys] | None = None):
        self.raw = raw or {}
        self.as_of = as_of
        # Stored cleaned tables, by source name, used in place of rebuilding them from raw.
        self.cleaned = cleaned or {}
        # Stored gold tables (dim_customers, dim_products, fact_sales), used in place of a new build.
        self.published = published or {}
        # Dimensions published earlier, whose surrogate keys a new build keeps.
        self.keys = keys or {}

    @classmethod
    def from_cleaned(cls, cleaned: dict[str, DataFrame], as_of: datetime.date = DEFAULT_AS_OF,
                     keys: dict[str, PublishedKeys] | None = None) -> Warehouse:
        """A warehouse whose business layer is built from already stored cleaned tables."""
        return cls(None, as_of, cleaned, keys=keys)

    @property
    def spark(self) -> SparkSession:
        frames = list(self.raw.values()) + list(self.cleaned.values()) + list(self.published.values())
        return frames[0].sparkSession

    def _silver(self, name: str, build) -> DataFrame:
        if name in self.cleaned:
            return self.cleaned[name]
        return build()

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, as_of: datetime.date = DEFAULT_AS_OF) -> Warehouse:
        return cls(read_sources(spark, source_dir), as_of)

    # cleaned layer
    @cached_property
    def silver_customers(self) -> DataFrame:
        return self._silver("crm_cust_info", lambda: silver.silver_customers(self.raw["crm_cust_info"]))

    @cached_property
    def silver_products(self) -> DataFrame:
        return self._silver("crm_prd_info", lambda: silver.silver_products(self.raw["crm_prd_info"]))

    @cached_property
    def silver_sales(self) -> DataFrame:
        return self._silver("crm_sales_details", lambda: silver.silver_sales(self.raw["crm_sales_details"]))

    @cached_property
    def silver_demographics(self) -> DataFrame:
        return self._silver("erp_cust_az12", lambda: silver.silver_demographics(self.raw["erp_cust_az12"], self.as_of))

    @cached_property
    def silver_locations(self) -> DataFrame:
        return self._silver("erp_loc_a101", lambda: silver.silver_locations(self.raw["erp_loc_a101"]))

    @cached_property
    def silver_categories(self) -> DataFrame:
        return self._silver("erp_px_cat_g1v2", lambda: silver.silver_categories(self.raw["erp_px_cat_g1v2"]))

    def silver_tables(self) -> dict[str, DataFrame]:
        """The six cleaned tables under their stored names, in load order."""
        return {
            "crm_cust_info": self.silver_customers,
            "crm_prd_info": self.silver_products,
            "crm_sales_details": self.silver_sales,
            "erp_cust_az12": self.silver_demographics,
            "erp_loc_a101": self.silver_locations,
            "erp_px_cat_g1v2": self.silver_categories,
        }

    # business layer
    @cached_property
    def customer_rows(self) -> DataFrame:
        return gold.customer_rows(self.silver_customers, self.silver_locations, self.silver_demographics)

    @cached_property
    def customers(self) -> gold.Dimension:
        if "dim_customers" in self.published:
            return gold.Dimension(self.published["dim_customers"], None)
        return gold.dim_customers(self.silver_customers, self.silver_locations, self.silver_demographics, self.keys.get("dim_customers"))

    @cached_property
    def products(self) -> gold.Dimension:
        if "dim_products" in self.published:
            return gold.Dimension(self.published["dim_products"], None)
        return gold.dim_products(self.silver_products, self.silver_categories, self.keys.get("dim_products"))

    @property
    def dim_customers(self) -> DataFrame:
        return self.customers.frame

    @property
    def dim_products(self) -> DataFrame:
        return self.products.frame

    @cached_property
    def star(self) -> DataFrame:
        if "fact_sales" in self.published:
            return gold.star_from_fact(self.published["fact_sales"], self.products, self.customers)
        return gold.star_rows(self.silver_sales, self.products, self.customers)

    @cached_property
    def sales_rows(self) -> DataFrame:
        """The star rows for reports that need no surrogate keys, so that neither dimension has to be numbered for them."""
        if "fact_sales" in self.published or "star" in self.__dict__:
            return self.star
        products, customers = gold.Dimension(self.current_products, None), gold.Dimension(self.customer_rows, None)
        return gold.star_rows(self.silver_sales, products, customers)

    @property
    def current_products(self) -> DataFrame:
        """Attributes of the current products, without surrogate keys unless the dimension is stored."""
        if "dim_products" in self.published:
            return self.published["dim_products"]
        return gold.product_rows(self.silver_products, self.silver_categories)

    @property
    def fact_sales(self) -> DataFrame:
        if "fact_sales" in self.published:
            return self.published["fact_sales"]
        return gold.fact_sales(self.star)
