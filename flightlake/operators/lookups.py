"""Country spelling -> ISO alpha-2 code -> continent.

Resolution order for one spelling, compared exactly (case, spaces and
accents count):

1. an exact match in ``country_aliases`` wins, even when the spelling is
   also a standard name;
2. otherwise an exact match in ``country_codes``;
3. the code's continent comes from ``country_continents``. A code without a
   continent keeps its code and gets a NULL continent.

The lookup is a join over three small listings, so it runs JVM-side and is
broadcast to every task instead of evaluating Python per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators.joins import broadcast_checked
from flightlake.functions.codes import known


def country_lookup(aliases: DataFrame, codes: DataFrame, continents: DataFrame) -> DataFrame:
    """``country, alpha2, continent`` for every spelling either listing knows.

    Aliases come first; standard names are added only for spellings no
    alias covers (an anti-join against the broadcast aliases). Each listing
    holds a spelling at most once, so the result has one row per spelling
    and the continent join cannot multiply it.
    """
    a = aliases.select("country", "alpha2")
    standard = codes.select("country", "alpha2").join(
        broadcast_checked(a.select("country")), "country", "left_anti")
    spellings = a.unionByName(standard)
    return spellings.join(broadcast_checked(continents.select("alpha2", "continent")),
                          "alpha2", "left").select("country", "alpha2", "continent")


def resolve_countries(df: DataFrame, lookup: DataFrame, country_col: str = "country") -> DataFrame:
    """``df`` with ``alpha2`` and ``continent`` of its ``country_col`` (NULL if unknown)."""
    keyed = broadcast_checked(lookup.withColumnRenamed("country", "_lookup_country"))
    return df.join(keyed, df[country_col] == keyed["_lookup_country"], "left").drop("_lookup_country")


def country_continent(airports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each distinct non-NULL airport country spelling with its code and continent."""
    spellings = airports.select("country").filter(F.col("country").isNotNull()).distinct()
    return resolve_countries(spellings, lookup).select("country", "alpha2", "continent")


def clean_airports(airports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Usable airports with their continent.

    Keeps rows whose icao is known and whose country resolves to a
    continent; repeated rows stay. The iata join key is not checked, so ''
    or 'N/A' codes stay when the row passes. Coordinates stay text.
    """
    usable = airports.filter(known("icao"))
    return (resolve_countries(usable, lookup)
            .filter(F.col("continent").isNotNull())
            .select(F.col("name").alias("name_airport"), "iata", "icao", "latitude",
                    "longitude", "country", "altitude", "continent"))
