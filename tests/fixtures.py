"""A small hand-worked warehouse with known answers.

Every row is made up for the tests.  Products p1 (toys), p2 (books), p3 (no
category), p4 (garden) and p5 (music, never sold); sellers s1 (campinas, SP)
and s2 (londrina, PR).  Order oN belongs to customer cN, was bought on
2024-01-0N and, if delivered, arrived on 2024-01-1N.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from saleshouse.schemas import TABLE_SCHEMAS


def d(day: int, month: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, day)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


CUSTOMERS = [
    ("c1", "u1", "01001", "sao paulo", "SP"),
    ("c2", "u1", "11010", "santos", "SP"),
    ("c3", "u2", "24020", "niteroi", "RJ"),
    ("c4", "u3", "32010", "contagem", "MG"),
    ("c5", "u4", "80010", "curitiba", "PR"),
    ("c6", "u5", "40010", "salvador", "BA"),
    ("c7", "u6", "50010", "recife", "PE"),
]
ORDERS = [
    ("o1", "c1", "delivered", d(11), d(1)),
    ("o2", "c2", "delivered", d(12), d(2)),
    ("o3", "c3", "delivered", d(13), d(3)),
    ("o4", "c4", "shipped", None, d(4)),
    ("o5", "c5", "delivered", d(15), d(5)),
    ("o6", "c6", "delivered", d(16), d(6)),
    ("o7", "c7", "delivered", d(17), d(7)),
]
SELLERS = [("s1", "13010", "campinas", "SP"), ("s2", "86010", "londrina", "PR")]
PRODUCTS = [
    ("p1", "toys", 10, 100, 1, money(100), money(10), money(10), money(10)),
    ("p2", "books", 10, 100, 1, money(100), money(10), money(10), money(10)),
    ("p3", "", None, None, None, None, None, None, None),
    ("p4", "garden", 10, 100, 1, money(100), money(10), money(10), money(10)),
    ("p5", "music", 10, 100, 1, money(100), money(10), money(10), money(10)),
]
ITEMS = [
    ("o1", 1, "p1", "s1", d(3), money(10), money(1)),
    ("o1", 2, "p1", "s1", d(3), money(10), money(1)),
    ("o2", 1, "p1", "s2", d(3), money(12), money(1)),
    ("o2", 2, "p3", "s2", d(3), money(100), money(1)),
    ("o3", 1, "p2", "s2", d(3), money(20), money(1)),
    ("o4", 1, "p2", "s2", d(4), money(25), money(1)),
    ("o5", 1, "p2", "s1", d(5), money(20), money(1)),
    ("o6", 1, "p1", "s1", d(6), money(10), money(1)),
    ("o7", 1, "p4", "s1", d(7), money("7.50"), money(1)),
]
PAYMENTS = (
    [("o1", "credit_card", 1, money(7))] * 3
    + [("o2", "credit_card", 1, money(114))]
    + [("o3", "voucher", 1, money(7))] * 3
    + [("o4", "boleto", 1, money(26)), ("o6", "boleto", 1, money(11)), ("o7", "boleto", 1, money("8.50"))]
)
REVIEWS = [
    ("o1", "r1", 1),
    ("o2", "r2", 2),
    ("o2", "r3", 3),
    ("o3", "r4", 2),
    ("o3", "r5", 2),
    ("o4", "r6", 5),
    ("o5", "r7", 4),
    ("o7", "r8", None),
]


def tables(spark) -> dict:
    rows = {
        "customers": CUSTOMERS,
        "orders": ORDERS,
        "sellers": SELLERS,
        "products": PRODUCTS,
        "order_items": ITEMS,
        "payments": PAYMENTS,
        "order_reviews": REVIEWS,
    }
    return {name: spark.createDataFrame(data, TABLE_SCHEMAS[name]) for name, data in rows.items()}
