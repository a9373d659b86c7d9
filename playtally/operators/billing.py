"""Message prices and sender bills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.pricing import (STANDARD_TARIFF, Tariff, bill_amount, message_cents,
                                 started_blocks, utf16_units)
from ..session import stored
from .common import running_aggregate, top_k_with_ties

#: High bits of a period number that cut a sender's periods into pieces of bounded size.
PERIOD_BITS = 12


def message_prices(messages: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Per message with text: UTF-16 length, started 10-unit blocks and cents."""
    units = utf16_units(F.col("text"))
    return (messages.where(F.col("text").isNotNull())
            .select("message_id", "user_id", units.alias("units"))
            .withColumn("blocks", started_blocks(F.col("units"), tariff.block_units))
            .withColumn("cents", message_cents(F.col("units"), tariff)))


def sender_bills(messages: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Per sender: messages and amount owed, 5% off the whole bill above 100
    messages, rounded half-even to the cent. Repeated rows count again."""
    priced = message_prices(messages.where(F.col("user_id").isNotNull()), tariff)
    return (priced.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.sum("cents").alias("_cents"))
            .select("user_id", "n_messages",
                    bill_amount(F.col("_cents"), F.col("n_messages"), tariff.discount_threshold,
                                tariff.discount_percent).alias("amount")))


def sender_invoices(messages: DataFrame, period_size: int = 1000, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Invoice of every sender for each period with a message of theirs: what they owe at
    its end less what earlier invoices charged.

    A period holds ``period_size`` message ids. The volume discount covers the whole bill,
    so the invoice on which a sender earns it also credits earlier periods and may be
    negative. Later messages never change an invoice, and a sender's invoices add up to
    their amount in ``sender_bills``. Repeated rows count again."""
    number = F.expr(f"(message_id - pmod(message_id, {int(period_size)})) div {int(period_size)}")
    periods = stored(message_prices(messages.where(F.col("user_id").isNotNull()), tariff)
                     .groupBy("user_id", number.alias("period"))
                     .agg(F.count(F.lit(1)).alias("n_messages"), F.sum("cents").alias("_cents")), "periods")
    bucket = F.shiftright("period", PERIOD_BITS)
    counted = running_aggregate(periods, ["user_id"], ["period"], bucket, F.col("n_messages"), "total_messages")
    summed = running_aggregate(counted, ["user_id"], ["period"], F.col("_bucket"), F.col("_cents"), "_total")

    def balance(cents: Column, count: Column) -> Column:
        return bill_amount(cents, count, tariff.discount_threshold, tariff.discount_percent)

    charged = balance(F.col("_total") - F.col("_cents"), F.col("total_messages") - F.col("n_messages"))
    return summed.select("user_id", "period", "n_messages", "total_messages",
                         (balance(F.col("_total"), F.col("total_messages")) - charged).cast("decimal(18,2)").alias("amount"))


def top_senders_by_bill(messages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` senders owing the most, ties at the cut kept."""
    return (top_k_with_ties(sender_bills(messages), "amount", k)
            .select("rank", "user_id", "n_messages", "amount"))


def message_price_distribution(messages: DataFrame) -> DataFrame:
    """Messages and cents earned per price."""
    return (message_prices(messages).groupBy("cents")
            .agg(F.count(F.lit(1)).alias("messages"))
            .withColumn("total_cents", F.col("messages") * F.col("cents")))
