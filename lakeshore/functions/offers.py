"""Rule-based offer labels and the effective price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions import col_of
from lakeshore.functions.numbers import int_or_null, round_half_up_exact

# Vehicle codes whose 4th letter would say electric but that are conventional ('O').
CONVENTIONAL_CODES = ["CCCC", "FCCC", "PCCC", "CDHC", "SFAC", "SPAC", "LFAC", "XFAC"]
# Group type codes that count as cars and buses.
CAR_TYPES = ["P", "B", "M"]
# Countries whose daily price table keeps pickups from yesterday on.
YESTERDAY_COUNTRIES = ["US", "CA"]


def channel(shop_detail: Column | str) -> Column:
    """'GDS' when characters 6-8 of the shop detail are exactly 'GDS', else 'No GDS'."""
    c = col_of(shop_detail)
    return F.when(c.substr(6, 3) == "GDS", "GDS").otherwise("No GDS")


def effective_price_value(converted: Column | str = "converted_price",
                          original: Column | str = "original_price") -> Column:
    """The original price when the converted one is null or 0, else the converted price (double)."""
    conv, orig = col_of(converted), col_of(original)
    return F.when(conv.isNull() | (conv == 0), orig).otherwise(conv)


def final_price(converted: Column | str = "converted_price", original: Column | str = "original_price") -> Column:
    """Effective price as decimal(10,2), rounded half up from the stored double."""
    return round_half_up_exact(effective_price_value(converted, original), 2, 10)


def final_currency(converted: Column | str = "converted_currency",
                   original: Column | str = "original_currency") -> Column:
    """Falls back to the original currency only when the converted one is null."""
    return F.coalesce(col_of(converted), col_of(original))


def protection_own(competitor: Column, protection: Column, own_brand: str) -> Column:
    return (F.when(competitor != own_brand, "Competitors")
            .when(int_or_null(protection) == 1, "Inclusive")
            .otherwise("Exclusive"))


def protection_competitors(competitor: Column, protection: Column, own_brand: str) -> Column:
    return (F.when(competitor == own_brand, F.lit(own_brand))
            .when(int_or_null(protection) == 1, "Inclusive")
            .otherwise("Exclusive"))


def powertrain(crs: Column) -> Column:
    fourth = crs.substr(4, 1)
    return (F.when(crs.endswith("E"), "E")
            .when(fourth == "H", "H")
            .when(crs.isin(CONVENTIONAL_CODES), "O")
            .when(fourth == "C", "E")
            .otherwise("O"))


def one_way(pickup_station: Column, return_station: Column) -> Column:
    return F.when(int_or_null(pickup_station) == int_or_null(return_station), "N").otherwise("Y")


def vehicle_type(type_code: Column, crs: Column) -> Column:
    return (F.when(type_code.isin(CAR_TYPES), "C&B")
            .when((type_code == "T") & (crs != "P"), "C&B")
            .otherwise("V&T"))


def code_label(code: Column, name: Column) -> Column:
    """'<code> <name>', null when either part is null."""
    return F.concat(code.cast("string"), F.lit(" "), name)


def market(country: Column, point_of_sale: Column) -> Column:
    return (F.when((country == "MC") & (point_of_sale == "FR"), "Domestic")
            .when(point_of_sale == country, "Domestic")
            .otherwise("Inbound"))
