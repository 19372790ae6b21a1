"""Declared schemas of the ten raw sources and of two event logs.

Money is in hundredths (BIGINT), instants are epoch milliseconds (BIGINT, UTC) and
every field is nullable. Nested documents keep their arrays of structs.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _ids(name: str) -> T.StructField:
    """An array of ``{id: string}`` link elements."""
    return T.StructField(
        name, T.ArrayType(T.StructType([T.StructField("id", T.StringType())])), True
    )


MERCHANT = T.StructType(
    [
        T.StructField("merchantId", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField(
            "redemptionAddress", T.StructType([T.StructField("cityTown", T.StringType())])
        ),
        T.StructField("isPublished", T.BooleanType()),
    ]
)

MAPPING = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField(
            "mappings",
            T.StructType([_ids("merchant"), _ids("chain"), _ids("businessAccount")]),
        ),
    ]
)

OFFER = T.StructType(
    [
        T.StructField("_id", T.LongType()),
        T.StructField(
            "offers",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "units",
                            T.ArrayType(T.StructType([T.StructField("otype", T.StringType())])),
                        )
                    ]
                )
            ),
        ),
    ]
)

DEAL = T.StructType(
    [
        T.StructField("_id", T.LongType()),
        T.StructField("categoryId", T.StringType()),
        T.StructField(
            "units", T.ArrayType(T.StructType([T.StructField("contractType", T.StringType())]))
        ),
    ]
)

RATINGS_AND_REVIEWS = T.StructType(
    [
        T.StructField("toMemberId", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField(
            "RatingContext",
            T.StructType(
                [
                    T.StructField(
                        "vouchers",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("orderId", T.LongType()),
                                    T.StructField("dealId", T.LongType()),
                                ]
                            )
                        ),
                    )
                ]
            ),
        ),
    ]
)

OUTLETS_OPEN_WITH_DEALS = T.StructType(
    [
        T.StructField("reporting_date", T.DateType()),
        T.StructField("Deal_ID", T.LongType()),
        T.StructField("Merchant_ID", T.LongType()),
        T.StructField("Outlet_live_status", T.StringType()),
    ]
)

ORDER_HEADER = T.StructType(
    [
        T.StructField("orderid", T.LongType()),
        T.StructField("customerid", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("ispaid", T.StringType()),
        T.StructField("totalprice", T.LongType()),
        T.StructField("payable", T.LongType()),
        T.StructField("promocode", T.StringType()),
        T.StructField("createdat", T.LongType()),
    ]
)

ORDER_LINE = T.StructType(
    [
        T.StructField("orderid", T.LongType()),
        T.StructField("orderlineid", T.LongType()),
        T.StructField("unitprice", T.LongType()),
        T.StructField("flatcommission", T.LongType()),
        T.StructField("marginpercentage", T.DoubleType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("merchantid", T.LongType()),
        T.StructField("dealid", T.LongType()),
        T.StructField("cashbackamount", T.LongType()),
    ]
)

ORDER_BOM = T.StructType(
    [
        T.StructField("orderid", T.LongType()),
        T.StructField("cashbackamount", T.LongType()),
    ]
)

PAYMENT_TRANSACTION = T.StructType(
    [
        T.StructField("orderid", T.LongType()),
        T.StructField("transactiontype", T.IntegerType()),
        T.StructField("paymentflag", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("paymentmode", T.IntegerType()),
        T.StructField("failurereason", T.IntegerType()),
    ]
)

PAYMENT_ATTEMPT_LOG = T.StructType(
    [
        T.StructField("attemptid", T.LongType()),
        T.StructField("orderid", T.LongType()),
        T.StructField("attemptedat", T.LongType()),
        T.StructField("transactiontype", T.IntegerType()),
        T.StructField("paymentflag", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("paymentmode", T.IntegerType()),
        T.StructField("failurereason", T.IntegerType()),
    ]
)

VOUCHER_STATUS_LOG = T.StructType(
    [
        T.StructField("orderlineid", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("changedat", T.LongType()),
    ]
)

# Source name -> declared schema, in the order the daily run reads them.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "merchant": MERCHANT,
    "mapping": MAPPING,
    "offer": OFFER,
    "deal": DEAL,
    "ratings_and_reviews": RATINGS_AND_REVIEWS,
    "outlets_open_with_deals": OUTLETS_OPEN_WITH_DEALS,
    "order_header": ORDER_HEADER,
    "order_line": ORDER_LINE,
    "order_bom": ORDER_BOM,
    "payment_transaction": PAYMENT_TRANSACTION,
}

# Event logs that some reports read; the daily refresh does not need them.
LOG_SCHEMAS: dict[str, T.StructType] = {
    "payment_attempt_log": PAYMENT_ATTEMPT_LOG,
    "voucher_status_log": VOUCHER_STATUS_LOG,
}
