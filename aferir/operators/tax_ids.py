"""Filling in missing and malformed tax ids from other rows of the same station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aferir.functions import digits_only, fold

SOUND_LENGTH = 14
PLACE = ("revenda", "municipio", "cep")


def recover_tax_ids(raw: DataFrame) -> DataFrame:
    """Add ``cnpj`` and ``cnpj_origin`` to raw survey rows; every row stays.

    A row's ``own`` id is kept if it has fourteen digits. Otherwise the id is ``recovered``
    from the row's place (company name, city and postcode in folded form), if the sound ids of
    all rows with that place are a single one; it is null and ``ambiguous`` if they are
    several, ``unknown`` if there are none or a part of the place is missing.

    Only rows without a sound id are joined, and evidence is gathered per distinct spelling of
    a place first, so a station with very many rows is never shuffled whole.
    """
    own = digits_only("cnpj_da_revenda")
    sound = F.coalesce(F.length(own) == SOUND_LENGTH, F.lit(False))
    spelled = raw.where(" and ".join(f"{name} is not null" for name in PLACE)).groupBy(*PLACE)
    spelled = spelled.agg(F.min(F.when(sound, own)).alias("least"), F.max(F.when(sound, own)).alias("greatest"))
    places = spelled.withColumns({f"folded_{name}": fold(name) for name in PLACE})
    folded = [f"folded_{name}" for name in PLACE]
    places = places.where(" and ".join(f"{name} != ''" for name in folded))
    evidence = places.groupBy(*folded).agg(F.min("least").alias("first_id"), F.max("greatest").alias("last_id"))
    lookup = places.select(*PLACE, *folded).join(evidence, folded).select(*PLACE, "first_id", "last_id")

    one = F.col("first_id") == F.col("last_id")
    origin = F.when(one, "recovered").when(F.col("first_id").isNotNull(), "ambiguous").otherwise("unknown")
    mended = raw.where(~sound).join(lookup, list(PLACE), "left").select(
        *[raw[name] for name in raw.columns], F.when(one, F.col("first_id")).alias("cnpj"), origin.alias("cnpj_origin")
    )
    return raw.where(sound).select("*", own.alias("cnpj"), F.lit("own").alias("cnpj_origin")).unionByName(mended)
