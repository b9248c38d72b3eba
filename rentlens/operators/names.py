"""Spellings of the same estate: addresses of one district that share most of their
pairs of neighbouring characters.

Only addresses that can reach the threshold are compared. If two sets overlap that
much, the rarest pieces of one include a piece among the rarest of the other, and
their sizes are close; both serve as join keys, and every pair found is then
checked exactly.
"""

from __future__ import annotations

import math
import os
import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens._shipping import ship_by_value

# The characters with the Unicode property White_Space.
_WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Keeps rounding from turning a bound that is met exactly into one that is missed.
_SLACK = 1e-9


def compared_form(text: str) -> str:
    """``text`` without differences of case, width and white space."""
    return _WHITE_SPACE.sub("", unicodedata.normalize("NFKC", text).casefold())


def pieces_of(form: str) -> list[str]:
    """The distinct pairs of neighbouring characters; a single character is its own piece."""
    return sorted({form[i : i + 2] for i in range(max(1, len(form) - 1))})


def _forms(addresses: pd.Series) -> pd.DataFrame:
    forms = [compared_form(a) for a in addresses]
    return pd.DataFrame({"form": forms, "pieces": [pieces_of(f) for f in forms]})


def _similar_forms(forms: DataFrame, threshold: float) -> DataFrame:
    """(form_a, form_b, similarity) for different forms of one (profile, area).

    ``forms`` has (profile, area, form_id, pieces), one row per form."""
    group = ["profile", "area"]
    pieces = forms.select(*group, "form_id", F.size("pieces").alias("n"), F.explode("pieces").alias("piece"))
    rarity = pieces.groupBy(*group, "piece").agg(F.count(F.lit(1)).alias("forms"))
    order = F.sort_array(F.collect_list(F.struct("forms", "piece")))
    ranked = pieces.join(rarity, [*group, "piece"]).groupBy(*group, "form_id", "n").agg(order.alias("order"))
    reach = (F.col("n") - F.ceil(F.col("n") * threshold - _SLACK) + 1).cast("int")
    rare = ranked.select(*group, "form_id", "n", F.explode(F.slice("order", F.lit(1), reach)).alias("rare"))
    # sizes of one class differ by less than the threshold allows, so partners are in the same class or the next
    size_class = F.floor(F.log("n") / F.lit(-math.log(threshold))).cast("int")
    rare = rare.select(*group, "form_id", "n", "rare.piece", size_class.alias("size_class"))
    smaller = rare.select(*group, "piece", "size_class", F.col("form_id").alias("form_b"), F.col("n").alias("n_b"))
    larger = rare.withColumn("size_class", F.explode(F.array("size_class", F.col("size_class") - 1)))
    larger = larger.select(*group, "piece", "size_class", F.col("form_id").alias("form_a"), F.col("n").alias("n_a"))
    close = (F.col("n_b") >= F.col("n_a") * threshold - _SLACK) & (
        (F.col("n_b") < F.col("n_a")) | ((F.col("n_b") == F.col("n_a")) & (F.col("form_a") < F.col("form_b")))
    )
    pairs = larger.join(smaller, [*group, "piece", "size_class"]).where(close).select(*group, "form_a", "form_b").distinct()
    sets = forms.select(*group, "form_id", "pieces")
    for side in ("a", "b"):
        own = sets.select(*group, F.col("form_id").alias(f"form_{side}"), F.col("pieces").alias(f"pieces_{side}"))
        pairs = pairs.join(own, [*group, f"form_{side}"])
    common = F.size(F.array_intersect("pieces_a", "pieces_b"))
    similarity = common / (F.size("pieces_a") + F.size("pieces_b") - common)
    return pairs.select(*group, "form_a", "form_b", similarity.alias("similarity")).where(F.col("similarity") >= threshold)


def estate_name_matches(listings_raw: DataFrame, out_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of different addresses of one site and district whose pieces overlap by
    ``threshold`` or more: (profile, area, addr_a, addr_b, similarity).

    The distinct addresses are stored with their pieces in ``out_dir``, as several steps read them."""
    group = ["profile", "area"]
    addresses = listings_raw.where("area IS NOT NULL AND addr IS NOT NULL").select(*group, "addr").distinct()
    form = F.pandas_udf(_forms, "form string, pieces array<string>")
    # the digest stands for the form, which may be very long
    formed = addresses.select(*group, "addr", form("addr").alias("f"))
    formed = formed.select(*group, "addr", F.sha2("f.form", 256).alias("form_id"), "f.pieces", (F.col("f.form") == "").alias("blank"))
    path = os.path.join(out_dir, "addresses")
    formed.write.parquet(path)
    formed = listings_raw.sparkSession.read.schema(formed.schema).parquet(path).where("NOT blank")
    forms = formed.groupBy(*group, "form_id").agg(F.first("pieces").alias("pieces"))
    same = forms.select(*group, F.col("form_id").alias("form_a"), F.col("form_id").alias("form_b"), F.lit(1.0).alias("similarity"))
    pairs = _similar_forms(forms, threshold).unionByName(same)
    for side in ("a", "b"):
        pairs = pairs.join(
            formed.select(*group, F.col("form_id").alias(f"form_{side}"), F.col("addr").alias(f"addr_{side}")), [*group, f"form_{side}"]
        )
    pairs = pairs.where("form_a != form_b OR addr_a < addr_b")
    return pairs.select(
        *group, F.least("addr_a", "addr_b").alias("addr_a"), F.greatest("addr_a", "addr_b").alias("addr_b"), "similarity"
    )


ship_by_value(__name__)
