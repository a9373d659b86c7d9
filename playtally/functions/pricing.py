"""Message pricing and bill amounts.

A message costs 5 cents, plus 1 cent per started block of 10 UTF-16 code
units of its text, plus 5 cents when the text is longer than 100 units.
A sender with more than 100 messages gets 5% off the whole bill. Bills
are summed in exact integer cents and rounded half-even to the cent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_CENTS = 5
BLOCK_UNITS = 10
LONG_TEXT_UNITS = 100
LONG_TEXT_CENTS = 5
DISCOUNT_THRESHOLD = 100
DISCOUNT_PERCENT = 5


@dataclass(frozen=True)
class Tariff:
    """Price list: cents per message, per started block, for long texts, and
    the volume discount on the whole bill."""
    base_cents: int = BASE_CENTS
    block_units: int = BLOCK_UNITS
    long_text_units: int = LONG_TEXT_UNITS
    long_text_cents: int = LONG_TEXT_CENTS
    discount_threshold: int = DISCOUNT_THRESHOLD
    discount_percent: int = DISCOUNT_PERCENT


STANDARD_TARIFF = Tariff()


def utf16_units(text: Column) -> Column:
    """Length in UTF-16 code units: characters beyond U+FFFF count 2."""
    return (F.octet_length(F.encode(text, "UTF-16BE")).cast("long") / 2).cast("long")


def started_blocks(units: Column, block: int = BLOCK_UNITS) -> Column:
    return F.floor((units + (block - 1)) / block).cast("long")


def message_cents(units: Column, tariff: Tariff = STANDARD_TARIFF) -> Column:
    return (F.lit(tariff.base_cents) + started_blocks(units, tariff.block_units)
            + F.when(units > tariff.long_text_units, tariff.long_text_cents).otherwise(0)).cast("long")


def bill_amount(total_cents: Column, n_messages: Column,
                threshold: int = DISCOUNT_THRESHOLD,
                discount_percent: int = DISCOUNT_PERCENT) -> Column:
    """Dollars as decimal(18,2): the discount applies to the whole bill."""
    percent = F.when(n_messages > threshold, 100 - discount_percent).otherwise(100)
    ten_thousandths = (total_cents * percent).cast("decimal(38,0)")
    return F.bround(ten_thousandths / F.lit(10000), 2).cast("decimal(18,2)")


def format_amount(amount: Column) -> Column:
    """``$`` and the amount without trailing zeros or grouping: $7, $6.72, $0.1."""
    return F.concat(F.lit("$"), F.regexp_replace(amount.cast("string"), r"\.?0+$", ""))
