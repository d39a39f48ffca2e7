"""City names that differ by one typing error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_city_names(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Pairs of city names that one inserted, deleted or replaced character turns into each other.

    Case and spaces around a name don't matter.  Each name is indexed under what
    is left when one of its characters is deleted.  Names that leave the same rest
    at the same place differ by a replaced character, and a name that equals
    another's rest lacks one; so only true pairs ever meet.
    """
    cities = customers.select("city").unionAll(sellers.select("city"))
    names = cities.select(F.lower(F.trim("city")).alias("name")).where("name <> ''").groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
    places = names.withColumn("place", F.explode(F.sequence(F.lit(1), F.length("name"))))
    rest = F.expr("concat(left(name, place - 1), substr(name, place + 1))")
    rests = places.select("name", "rows", "place", rest.alias("rest"))

    a, b = (rests.select(F.struct("name", "rows").alias(side), "place", "rest") for side in "ab")
    replaced = a.join(b, ["place", "rest"]).where("a.name < b.name").select("a", "b")
    shorter = names.select(F.struct("name", "rows").alias("shorter"), F.col("name").alias("rest"))
    longer = rests.select("rest", F.struct("name", "rows").alias("longer")).distinct()
    inserted = shorter.join(longer, "rest").select(F.least("shorter", "longer").alias("a"), F.greatest("shorter", "longer").alias("b"))
    return replaced.unionAll(inserted).select(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), F.col("a.rows").alias("rows_a"), F.col("b.rows").alias("rows_b")
    )
