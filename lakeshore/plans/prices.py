"""Competitor offer prices.

Scraped offers land in day folders.  The daily price table keeps, for
every search key, the latest observation of the last 16 folders, enriches
it with the live pickup branch and vehicle group and labels it; a
monitored subset is written per country.  The coverage and market reports
below read the same inputs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions import offers as rules
from lakeshore.functions import times
from lakeshore.functions.numbers import int_or_null
from lakeshore.operators.joins import broadcast_if_small, live_rows
from lakeshore.operators.latest import first_per_key
from lakeshore.operators.runs import equal_runs
from lakeshore.sinks.versions import read_current, write_version
from lakeshore.session import fresh_dir
from lakeshore.sources.folders import read_day_folders
from lakeshore.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 11, 30)
DEFAULT_OWN_BRAND = "Orbis"
WINDOW_DAYS = 16

# Landed offer columns, in order.
OFFER_COLUMNS = [
    "protection", "competitor", "broker", "mapped_scrs", "mapped_fmod", "mapped_crs", "length_of_rent",
    "pickup_date_time", "pickup_station", "return_date_time", "return_station", "tariff_type",
    "payment_type", "customer_no", "mapped_mileage", "point_of_sales", "original_vehicle_category",
    "original_crs", "original_mileage", "shop_detail", "created_at", "shop_date_time", "converted_price",
    "original_price", "converted_currency", "original_currency", "original_sample_vehicle", "rate_level",
    "own_plan", "year", "month", "day",
]
# Non-text offer columns and their types; every other offer column is text.
OFFER_TYPES = {
    "pickup_date_time": "timestamp_ntz", "return_date_time": "timestamp_ntz", "created_at": "timestamp_ntz",
    "shop_date_time": "timestamp_ntz", "converted_price": "double", "original_price": "double",
    "year": "int", "month": "int", "day": "int",
}
OFFER_SCHEMA = ", ".join(f"{c} {OFFER_TYPES.get(c, 'string')}" for c in OFFER_COLUMNS)
# A search: the first 19 offer columns plus the sales channel.
SEARCH_KEY = OFFER_COLUMNS[:19] + ["channel"]
# The offer columns outside the key and the ranking, used to break full ties.
TIE_BREAK_COLUMNS = ["converted_price", "original_price", "converted_currency", "original_currency", "shop_detail",
                     "original_sample_vehicle", "rate_level", "own_plan", "year", "month", "day"]

DIMENSION_COLUMNS = ["branch_code", "branch_label", "country", "region_code", "region_label", "pool_code",
                     "pool_label", "vehicle_type", "market"]

# The daily price table, in order.
PRICE_TABLE_COLUMNS = [
    "protection", "protection_own", "protection_competitors", "competitor", "broker",
    "shop_at", "shop_week", "shop_date_id", "days_since_shop", "shop_detail", "channel",
    "final_price", "final_currency", "vehicle_category_original", "crs_original", "sample_vehicle_original",
    "scrs_mapped", "fmod_mapped", "crs_mapped", "powertrain", "vehicle_type", "rental_days", "rental_days_text",
    "pickup_at", "pickup_date", "pickup_week_start", "pickup_week", "pickup_month", "pickup_weekday",
    "pickup_date_id", "return_at", "return_date_id",
    "branch_code", "branch_label", "country", "region_code", "region_label", "pool_code", "pool_label",
    "return_branch_code", "one_way",
    "tariff_type", "payment_type", "customer_no", "mileage_original", "mileage_mapped", "point_of_sale", "market",
    "rate_level", "own_plan", "record_sequence", "loaded_at",
]


# ---------------------------------------------------------------- building blocks

def folder_date() -> Column:
    """The date of the day folder an offer landed in; null for an impossible date, never an error."""
    return F.to_date(F.try_make_timestamp_ntz(F.col("year"), F.col("month"), F.col("day"),
                                              F.lit(0), F.lit(0), F.lit(0)))


def day_folder_filter(as_of: dt.date, days: int) -> Column:
    """Rows of the ``days`` day folders ending at ``as_of``.

    Written as equalities and IN lists on year, month and day so that it
    prunes folder partitions and reaches the Parquet reader as pushed filters.
    """
    wanted = [as_of - dt.timedelta(days=i) for i in range(days)]
    by_month: dict[tuple[int, int], list[int]] = {}
    for d in wanted:
        by_month.setdefault((d.year, d.month), []).append(d.day)
    cond = None
    for (y, m), ds in sorted(by_month.items()):
        part = (F.col("year") == y) & (F.col("month") == m) & F.col("day").isin(sorted(ds))
        cond = part if cond is None else (cond | part)
    return cond


def recent_folders(offers: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    """Offers landed in the day folders [as_of - (days-1), as_of]; missing folders add nothing."""
    return offers.where(day_folder_filter(as_of, days))


def with_channel(offers: DataFrame) -> DataFrame:
    return offers.withColumn("channel", rules.channel("shop_detail"))


def search_order() -> list[Column]:
    """Latest scrape first, then latest shop time (a missing one last), then lowest effective price (a missing one first).

    The remaining columns only make the pick among full ties deterministic.
    """
    return [
        F.col("created_at").desc_nulls_first(),
        F.col("shop_date_time").desc_nulls_last(),
        rules.effective_price_value().asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in TIE_BREAK_COLUMNS],
    ]


def latest_offers(offers: DataFrame) -> DataFrame:
    """One row per search key: the 32 offer columns of the kept row plus ``channel``."""
    return first_per_key(with_channel(offers), SEARCH_KEY, search_order()).select(*OFFER_COLUMNS, "channel")


def price_observations(offers: DataFrame) -> DataFrame:
    """What each search cost whenever it was scraped: one row per search key and ``created_at``.

    Rows without a price say nothing.  Of several rows scraped at the same time the one with the latest shop
    time counts (a missing one last), then the lowest price, then the least currency.
    """
    priced = with_channel(offers).select(*SEARCH_KEY, "created_at", "shop_date_time", rules.final_price().alias("final_price"),
                                         rules.final_currency().alias("final_currency")).where(F.col("final_price").isNotNull())
    order = [F.col("shop_date_time").desc_nulls_last(), F.col("final_price"), F.col("final_currency").asc_nulls_first()]
    return first_per_key(priced, [*SEARCH_KEY, "created_at"], order).drop("shop_date_time")


def price_periods(offers: DataFrame) -> DataFrame:
    """The periods during which a search's price and currency stayed the same.

    A period lasts from its first observation to that of the search's next period; the last one is open.
    """
    runs = equal_runs(price_observations(offers), SEARCH_KEY, "created_at", ["final_price", "final_currency"])
    return runs.select(*SEARCH_KEY, F.col("first_at").alias("valid_from"), F.col("next_at").alias("valid_to"),
                       "final_price", "final_currency", F.col("rows").alias("observations"))


def attach_dimensions(offers: DataFrame, branches: DataFrame, groups: DataFrame) -> DataFrame:
    """Left-join the live pickup branch and vehicle group and derive the dimension labels.

    Offers whose branch or group is missing or deleted keep nulls; several
    live matches multiply the row.  Both dimensions are fixed lookup
    tables; they are broadcast when their estimated size allows.
    """
    b = live_rows(branches).select(
        F.col("brnc_code").alias("_brnc_code"),
        rules.code_label(F.col("brnc_code"), F.col("brnc_name")).alias("branch_label"),
        F.col("brnc_country_code_iso").alias("country"),
        F.col("brnc_region_code").alias("region_code"),
        rules.code_label(F.col("brnc_region_code"), F.col("brnc_region")).alias("region_label"),
        F.col("brnc_pool_code").alias("pool_code"),
        rules.code_label(F.col("brnc_pool_code"), F.col("brnc_pool_name")).alias("pool_label"),
    )
    g = live_rows(groups).select(F.col("vhgr_crs").alias("_vhgr_crs"), F.col("vhgr_type_code").alias("_type_code"))
    keyed = offers.withColumn("branch_code", int_or_null("pickup_station"))
    joined = (keyed
              .join(broadcast_if_small(b), F.col("branch_code") == F.col("_brnc_code"), "left")
              .join(broadcast_if_small(g), F.col("mapped_crs") == F.col("_vhgr_crs"), "left"))
    return (joined
            .withColumn("vehicle_type", rules.vehicle_type(F.col("_type_code"), F.col("mapped_crs")))
            .withColumn("market", rules.market(F.col("country"), F.col("point_of_sales")))
            .drop("_brnc_code", "_vhgr_crs", "_type_code"))


def calendar_columns(as_of: dt.date) -> dict[str, Column]:
    shop, pickup, ret = F.col("shop_date_time"), F.col("pickup_date_time"), F.col("return_date_time")
    return {
        "shop_week": times.week_label(shop),
        "shop_date_id": times.date_id(shop),
        "days_since_shop": F.datediff(F.lit(as_of), F.to_date(shop)),
        "pickup_date": times.date_text(pickup),
        "pickup_week_start": times.week_start(pickup),
        "pickup_week": times.week_label(pickup),
        "pickup_month": times.month_label(pickup, "_"),
        "pickup_weekday": times.weekday_name(pickup),
        "pickup_date_id": times.date_id(pickup),
        "return_date_id": times.date_id(ret),
    }


def class_columns(own_brand: str) -> dict[str, Column]:
    comp, prot = F.col("competitor"), F.col("protection")
    return {
        "channel": rules.channel("shop_detail"),
        "protection_own": rules.protection_own(comp, prot, own_brand),
        "protection_competitors": rules.protection_competitors(comp, prot, own_brand),
        "powertrain": rules.powertrain(F.col("mapped_crs")),
        "one_way": rules.one_way(F.col("pickup_station"), F.col("return_station")),
    }


def pickup_horizon(as_of: dt.date) -> Column:
    """Pickups from yesterday on in US and CA, from today on elsewhere (unknown country included)."""
    yesterday = times.ntz_literal(as_of - dt.timedelta(days=1))
    today = times.ntz_literal(as_of)
    limit = F.when(F.col("country").isin(rules.YESTERDAY_COUNTRIES), yesterday).otherwise(today)
    return F.col("pickup_date_time") >= limit


def daily_price_table(offers: DataFrame, branches: DataFrame, groups: DataFrame,
                      as_of: dt.date = DEFAULT_AS_OF, own_brand: str = DEFAULT_OWN_BRAND,
                      loaded_at: Column | None = None) -> DataFrame:
    """The 52-column daily price table."""
    window = recent_folders(offers, as_of, WINDOW_DAYS).where(
        F.col("pickup_date_time") >= times.ntz_literal(as_of - dt.timedelta(days=1)))
    enriched = attach_dimensions(latest_offers(window), branches, groups).where(pickup_horizon(as_of))
    cal = calendar_columns(as_of)
    cls = class_columns(own_brand)
    loaded = loaded_at if loaded_at is not None else F.localtimestamp()
    out = {
        "protection": F.col("protection"),
        "protection_own": cls["protection_own"],
        "protection_competitors": cls["protection_competitors"],
        "competitor": F.col("competitor"),
        "broker": F.col("broker"),
        "shop_at": F.col("shop_date_time"),
        "shop_week": cal["shop_week"],
        "shop_date_id": cal["shop_date_id"],
        "days_since_shop": cal["days_since_shop"],
        "shop_detail": F.col("shop_detail"),
        "channel": F.col("channel"),
        "final_price": rules.final_price(),
        "final_currency": rules.final_currency(),
        "vehicle_category_original": F.col("original_vehicle_category"),
        "crs_original": F.col("original_crs"),
        "sample_vehicle_original": F.col("original_sample_vehicle"),
        "scrs_mapped": F.col("mapped_scrs"),
        "fmod_mapped": F.col("mapped_fmod"),
        "crs_mapped": F.col("mapped_crs"),
        "powertrain": cls["powertrain"],
        "vehicle_type": F.col("vehicle_type"),
        "rental_days": int_or_null("length_of_rent"),
        "rental_days_text": F.col("length_of_rent"),
        "pickup_at": F.col("pickup_date_time"),
        "pickup_date": cal["pickup_date"],
        "pickup_week_start": cal["pickup_week_start"],
        "pickup_week": cal["pickup_week"],
        "pickup_month": cal["pickup_month"],
        "pickup_weekday": cal["pickup_weekday"],
        "pickup_date_id": cal["pickup_date_id"],
        "return_at": F.col("return_date_time"),
        "return_date_id": cal["return_date_id"],
        "branch_code": F.col("branch_code"),
        "branch_label": F.col("branch_label"),
        "country": F.col("country"),
        "region_code": F.col("region_code"),
        "region_label": F.col("region_label"),
        "pool_code": F.col("pool_code"),
        "pool_label": F.col("pool_label"),
        "return_branch_code": F.col("return_station"),
        "one_way": cls["one_way"],
        "tariff_type": F.col("tariff_type"),
        "payment_type": F.col("payment_type"),
        "customer_no": F.col("customer_no"),
        "mileage_original": int_or_null("original_mileage", "bigint"),
        "mileage_mapped": F.col("mapped_mileage"),
        "point_of_sale": F.col("point_of_sales"),
        "market": F.col("market"),
        "rate_level": F.col("rate_level"),
        "own_plan": F.col("own_plan"),
        "record_sequence": F.lit(1).cast("int"),
        "loaded_at": loaded.cast("timestamp_ntz"),
    }
    return enriched.select(*[out[c].alias(c) for c in PRICE_TABLE_COLUMNS])


def monitored_prices(prices: DataFrame, monitor_lists: DataFrame) -> DataFrame:
    """Rows whose (country, rental days) and (country, vehicle code) are both monitored.

    Inner joins with the raw list rows: a repeated list entry repeats the row.
    """
    lengths = monitor_lists.where(F.col("list_name") == "lor").select(
        F.col("ycpr_country").alias("_lor_country"), F.col("ycpr_lor").alias("_lor"))
    codes = monitor_lists.where(F.col("list_name") == "crs").select(
        F.col("ycpr_country").alias("_crs_country"), F.col("ycpr_crs").alias("_crs"))
    joined = (prices
              .join(broadcast_if_small(lengths),
                    (F.col("country") == F.col("_lor_country")) & (F.col("rental_days") == F.col("_lor")))
              .join(broadcast_if_small(codes),
                    (F.col("country") == F.col("_crs_country")) & (F.col("crs_mapped") == F.col("_crs"))))
    return joined.select(*prices.columns)


def price_gap_to_own_brand(prices: DataFrame, own_brand: str = DEFAULT_OWN_BRAND) -> DataFrame:
    own = F.col("competitor") == own_brand
    own_min = F.min(F.when(own, F.col("final_price")))
    comp_min = F.min(F.when(~own | F.col("competitor").isNull(), F.col("final_price")))
    agg = (prices.groupBy("country", "crs_mapped", "rental_days", "pickup_date")
           .agg(own_min.alias("own_min"), comp_min.alias("competitor_min"), F.count(F.lit(1)).alias("offers")))
    o, c = F.col("own_min").cast("double"), F.col("competitor_min").cast("double")
    gap = F.when(c != 0, (o - c) / c * 100)
    return agg.select("country", "crs_mapped", "rental_days", "pickup_date", "own_min", "competitor_min",
                      gap.alias("gap_pct"), "offers")


def price_quantiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of non-null final prices per country, vehicle code and rental length."""
    priced = prices.where(F.col("final_price").isNotNull())
    q = F.percentile_approx(F.col("final_price").cast("double"), [0.25, 0.5, 0.75], accuracy)
    agg = priced.groupBy("country", "crs_mapped", "rental_days").agg(
        F.count(F.lit(1)).alias("offers"), q.alias("_q"))
    return agg.select("country", "crs_mapped", "rental_days", "offers",
                      F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def null_mask(cols: Sequence[str]) -> Column:
    """An integer with bit i set when column i is null.

    Spark's hash skips null fields, so keys that differ only in which field
    is null would hash alike; adding the mask keeps them apart.
    """
    mask = F.lit(0).cast("bigint")
    for i, c in enumerate(cols):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return mask


def search_fingerprint() -> Column:
    """A 64-bit hash of the search key that tells nulls apart (see ``null_mask``)."""
    return F.xxhash64(null_mask(SEARCH_KEY), *SEARCH_KEY)


def booking_curve(offers: DataFrame, branches: DataFrame, groups: DataFrame, as_of: dt.date = DEFAULT_AS_OF, own_brand: str = DEFAULT_OWN_BRAND) -> DataFrame:
    """Mean daily prices by country, vehicle code and days until pickup, over the price table of every past day.

    The table of a day holds the latest offer of the last WINDOW_DAYS day folders for each search.  Instead of building
    it again for every day, each search keeps its best offer per folder, which then stands for an unbroken run of days: no
    better offer is in their window.  Only these days are listed.  Prices are added up before the dimensions are joined.
    """
    price = rules.effective_price_value()
    # The greatest is the offer that the price table keeps: see search_order.
    rank = F.struct("created_at", "shop_date_time", price.isNull().alias("unpriced"), (-price).alias("cheapest"), rules.final_price().alias("final_price"))
    search = ["_search", "competitor", "mapped_crs", "pickup_station", "length_of_rent", "pickup_date"]
    landed = with_channel(offers).where(folder_date() <= F.lit(as_of)).select(
        search_fingerprint().alias("_search"), *search[1:-1], F.to_date("pickup_date_time").alias("pickup_date"),
        F.unix_date(folder_date()).cast("bigint").alias("_folder"), rank.alias("_offer"))
    days = landed.select(F.col("_folder").alias("_at")).distinct()
    # One shuffle and one sort by search serve both steps.  Combining before the shuffle would sort each task's whole input.
    best = landed.repartition(*search).groupBy(*search, "_folder").agg(F.max("_offer").alias("_offer"))
    around = Window.partitionBy(*search).orderBy("_folder").rangeBetween(1 - WINDOW_DAYS, WINDOW_DAYS - 1)
    folder, offer = F.col("_folder"), F.col("_offer")
    rivals = best.withColumn("_rivals", F.collect_list(F.struct("_folder", "_offer")).over(around))
    before = F.filter("_rivals", lambda r: (r["_folder"] < folder) & (r["_offer"] > offer))
    after = F.filter("_rivals", lambda r: (r["_folder"] > folder) & (r["_offer"] >= offer))
    # The last better offer before it must have left the window; missing bounds are passed over.
    shown = rivals.select(*search, "_offer", F.greatest(folder, F.array_max(before)["_folder"] + WINDOW_DAYS).alias("_from"),
                          F.least(folder + WINDOW_DAYS - 1, F.array_min(after)["_folder"] - 1).alias("_to")).where("_from <= _to")
    shown = shown.withColumn("_at", F.explode(F.sequence("_from", "_to"))).withColumn("_day", F.date_from_unix_date(F.col("_at").cast("int")))
    kept = shown.where(F.datediff("pickup_date", "_day") >= -1).join(broadcast_if_small(days), "_at", "left_semi")

    rental_days = int_or_null("length_of_rent")
    daily = F.when(rental_days >= 1, F.col("_offer.final_price").cast("double") / rental_days)
    own = F.coalesce(F.col("competitor") == own_brand, F.lit(False))
    priced = kept.select("pickup_station", "mapped_crs", F.datediff("pickup_date", "_day").alias("lead_days"), own.alias("_own"), daily.alias("_daily")).where("_daily is not null")
    sums = priced.groupBy("pickup_station", "mapped_crs", "lead_days", "_own").agg(F.sum("_daily").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    placed = attach_dimensions(sums.withColumn("point_of_sales", F.lit(None).cast("string")), branches, groups)
    first_day = F.when(F.col("country").isin(rules.YESTERDAY_COUNTRIES), -1).otherwise(0)
    own = F.col("_own")

    def mean(rows: Column) -> Column:
        return F.try_divide(F.sum(F.when(rows, F.col("_sum"))), F.sum(F.when(rows, F.col("_n"))))

    return placed.where(F.col("lead_days") >= first_day).groupBy("country", F.col("mapped_crs").alias("crs_mapped"), "lead_days").agg(
        mean(own).alias("own_price"), mean(~own).alias("competitor_price"), F.sum("_n").alias("offers"))


def distinct_searches_per_day(offers: DataFrame) -> DataFrame:
    """Rows and distinct search keys per day folder and competitor.

    Searches are counted as distinct 64-bit fingerprints: exact unless two
    keys of one group collide (odds about n^2 / 2^65).  A dense sketch would
    be cheaper but misses its error bound on small groups.  The first
    aggregation groups by (day, competitor, fingerprint), which spreads even
    a hot day or competitor over all tasks and combines repeats map-side;
    the second is a small per-group sum.
    """
    keyed = with_channel(offers).select(folder_date().alias("folder_date"), "competitor",
                                        search_fingerprint().alias("_fp"))
    per_search = keyed.groupBy("folder_date", "competitor", "_fp").agg(F.count(F.lit(1)).alias("_n"))
    return (per_search.groupBy("folder_date", "competitor")
            .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("searches")))


def scrape_coverage(offers: DataFrame) -> DataFrame:
    """Rows, late rows, repeats, unpriced and GDS rows per day folder, competitor and point of sale.

    Whole-row repeats are counted by grouping on every column first (nulls
    equal, map-side combined), so no distinct count over wide rows is needed.
    """
    by_row = offers.groupBy(*OFFER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    fd = folder_date()
    flags = by_row.select(
        fd.alias("folder_date"), "competitor", "point_of_sales", "_copies",
        (F.to_date("created_at") < fd).cast("int").alias("_late"),
        rules.final_price().isNull().cast("int").alias("_no_price"),
        (rules.channel("shop_detail") == "GDS").cast("int").alias("_gds"),
    )
    n = F.col("_copies")
    return (flags.groupBy("folder_date", "competitor", "point_of_sales")
            .agg(F.sum(n).alias("row_count"),
                 F.sum(n * F.col("_late")).alias("late_rows"),
                 (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
                 F.sum(n * F.col("_no_price")).alias("no_price"),
                 F.sum(n * F.col("_gds")).alias("gds_rows")))


def calendar_keys(offers: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    cal = calendar_columns(as_of)
    return offers.select("shop_date_time", "pickup_date_time", "return_date_time",
                         *[cal[c].alias(c) for c in ("shop_week", "shop_date_id", "days_since_shop", "pickup_date",
                                                     "pickup_week_start", "pickup_week", "pickup_month",
                                                     "pickup_weekday", "pickup_date_id", "return_date_id")])


def effective_prices(offers: DataFrame) -> DataFrame:
    return offers.select("converted_price", "original_price", "converted_currency", "original_currency",
                         rules.final_price().alias("final_price"), rules.final_currency().alias("final_currency"))


def offer_labels(offers: DataFrame, own_brand: str = DEFAULT_OWN_BRAND) -> DataFrame:
    cls = class_columns(own_brand)
    return offers.select("competitor", "protection", "shop_detail", "mapped_crs", "pickup_station", "return_station",
                         *[cls[c].alias(c) for c in ("channel", "protection_own", "protection_competitors",
                                                     "powertrain", "one_way")])


# ---------------------------------------------------------------- publishing

def daily_prices_from_day_folders(spark: SparkSession, offers_root: str, dimensions_root: str,
                                  as_of: dt.date = DEFAULT_AS_OF, own_brand: str = DEFAULT_OWN_BRAND) -> DataFrame:
    """The daily price table from a year=/month=/day= offer dataset, listing only the window's folders."""
    offers = read_day_folders(spark, offers_root, as_of, WINDOW_DAYS)
    if offers is None:
        offers = spark.createDataFrame([], OFFER_SCHEMA)
    return daily_price_table(offers, read_table(spark, dimensions_root, "branches"),
                             read_table(spark, dimensions_root, "vehicle_groups"), as_of, own_brand)


def publish_daily_price_table(spark: SparkSession, root: str, target: str, as_of: dt.date = DEFAULT_AS_OF,
                              own_brand: str = DEFAULT_OWN_BRAND) -> str:
    """Write the daily price table as a new version of ``target``; the previous version
    stays current until this write has committed."""
    df = daily_price_table(read_table(spark, root, "offers"), read_table(spark, root, "branches"),
                           read_table(spark, root, "vehicle_groups"), as_of, own_brand)
    return write_version(df, target)


def publish_monitored_prices(spark: SparkSession, price_table: str, monitor_lists: DataFrame, target: str) -> str:
    """Read the committed daily price table back and write the monitored subset, one folder per country."""
    subset = monitored_prices(read_current(spark, price_table), monitor_lists)
    return write_version(subset, target, partition_by=["country"])


# ---------------------------------------------------------------- queries over a table root

def _offers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "offers")


def offer_latest_all_days(spark: SparkSession, root: str) -> DataFrame:
    return latest_offers(_offers(spark, root))


def offer_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Price history of every search over all landed folders."""
    return price_periods(read_table(spark, root, "offers"))


def offer_booking_curve(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, own_brand: str = DEFAULT_OWN_BRAND) -> DataFrame:
    """How own and competitor prices develop as the pickup comes closer."""
    return booking_curve(*[read_table(spark, root, name) for name in ("offers", "branches", "vehicle_groups")], as_of, own_brand)


def offer_dimension_join(spark: SparkSession, root: str) -> DataFrame:
    df = attach_dimensions(_offers(spark, root), read_table(spark, root, "branches"),
                           read_table(spark, root, "vehicle_groups"))
    return df.select(*OFFER_COLUMNS, *DIMENSION_COLUMNS)


def offer_calendar_keys(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return calendar_keys(_offers(spark, root), as_of)


def offer_effective_price(spark: SparkSession, root: str) -> DataFrame:
    return effective_prices(_offers(spark, root))


def offer_classes(spark: SparkSession, root: str, own_brand: str = DEFAULT_OWN_BRAND) -> DataFrame:
    return offer_labels(_offers(spark, root), own_brand)


def recent_offer_folders(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                         days: int = WINDOW_DAYS) -> DataFrame:
    return recent_folders(_offers(spark, root), as_of, days)


def latest_offer_prices(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                        own_brand: str = DEFAULT_OWN_BRAND) -> DataFrame:
    return daily_price_table(_offers(spark, root), read_table(spark, root, "branches"),
                             read_table(spark, root, "vehicle_groups"), as_of, own_brand)


def monitored_offer_prices(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                           own_brand: str = DEFAULT_OWN_BRAND, workspace: str | None = None) -> DataFrame:
    """Publish the daily price table to ``workspace`` (a fresh shared folder by default),
    then derive the monitored subset from the written table."""
    table = workspace or fresh_dir(spark, "daily_prices")
    publish_daily_price_table(spark, root, table, as_of, own_brand)
    return monitored_prices(read_current(spark, table), read_table(spark, root, "monitor_lists"))


def offer_price_gap_to_own_brand(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                                 own_brand: str = DEFAULT_OWN_BRAND) -> DataFrame:
    return price_gap_to_own_brand(latest_offer_prices(spark, root, as_of, own_brand), own_brand)


def offer_price_quantiles(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                          own_brand: str = DEFAULT_OWN_BRAND) -> DataFrame:
    return price_quantiles(latest_offer_prices(spark, root, as_of, own_brand))


def offer_distinct_searches_per_day(spark: SparkSession, root: str) -> DataFrame:
    return distinct_searches_per_day(_offers(spark, root))


def offer_scrape_coverage(spark: SparkSession, root: str) -> DataFrame:
    return scrape_coverage(_offers(spark, root))


def offer_columns() -> Sequence[str]:
    return list(OFFER_COLUMNS)
