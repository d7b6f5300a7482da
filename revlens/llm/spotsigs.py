"""Document fingerprints from chains of content words after common words (SpotSigs).

Running text is full of common words (articles, forms of "to be"), menus and
link lists are not. Each occurrence of such an anchor, with the content words
that follow it, is one signature; the set of a text's signatures is its
fingerprint, which hardly changes with the page around the text (Theobald et
al., 2008). Only DataFrame functions are used.

Similar fingerprints are found without comparing all of them. Sets of very
different size cannot be alike, so each is looked up among those of its own and
the next larger range of sizes only. Two similar sets also share one of their few
rarest signatures, so no others are looked up, and pairs whose remaining
signatures could not suffice are left out before any comparison.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.common import whole_text, written

# Common words of English, German, French and Spanish.
ANCHORS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "with",
    "auf", "das", "den", "der", "die", "ein", "eine", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "avec", "dans", "des", "du", "est", "et", "la", "le", "les", "ou", "par", "pour", "que", "qui", "sur", "un", "une",
    "al", "como", "con", "de", "del", "el", "en", "las", "lo", "los", "no", "para", "por", "se", "su", "y",
)
# Content words in a chain, and how far after the anchor they may lie.
CHAIN, REACH = 3, 8
# Fingerprints at least this alike belong to near duplicates.
ALIKE = 0.8


def words_of(text: Column) -> Column:
    """Lower-case words of a text: runs of letters, marks and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda word: word != "")


def signatures(words: Column, text: Column) -> Column:
    """The fingerprint as a sorted set of 32-bit numbers.

    ``words`` must be a column of its own, as it is read once per anchor. A text
    without any chain is its own single signature; an empty text has none.
    """

    def chain(anchor: Column, place: Column) -> Column:
        ahead = F.filter(F.slice(words, place + 2, REACH), lambda word: ~word.isin(*ANCHORS))
        spot = F.slice(ahead, 1, CHAIN)
        return F.when(F.size(spot) > 0, F.hash(anchor, spot))

    spots = F.transform(words, lambda word, place: F.when(word.isin(*ANCHORS), chain(word, place)))
    found = F.array_sort(F.array_distinct(F.filter(spots, lambda spot: spot.isNotNull())))
    whole = F.when(text == "", F.array().cast("array<int>")).otherwise(F.array(F.hash(text)))
    return F.when(F.size(found) > 0, found).otherwise(whole)


def likeness(own: Column, other: Column) -> Column:
    """Jaccard similarity of two fingerprints; two empty ones are alike."""
    shared = F.size(F.array_intersect(own, other))
    united = F.size(own) + F.size(other) - shared
    return F.when(united == 0, F.lit(1.0)).otherwise(shared / F.greatest(united, F.lit(1)))


def printed(fingerprint: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each signature."""
    digits = F.transform(fingerprint, lambda spot: F.lpad(F.hex(spot.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def similar_fingerprints(docs: DataFrame, least: float = ALIKE, id_col: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Which documents have which fingerprint, and which fingerprints are alike.

    Returns ``id, mark`` for every row of ``docs`` and ``a, b, likeness`` for every
    pair of different marks whose likeness is ``least`` or more, each pair once with
    the smaller set as ``a``. Documents of equal fingerprints share a mark, so copies
    are never compared. Null texts are empty, and empty texts share a mark without
    partners. Ids may be null or repeat.
    """
    text = docs.select(F.col(id_col).alias("id"), whole_text().alias("text")).withColumn("words", words_of(F.col("text")))
    signed = text.select("id", signatures(F.col("words"), F.col("text")).alias("spots"))
    signed = written(signed.withColumn("mark", F.sha2(printed(F.col("spots")).cast("binary"), 256)))
    sets = written(signed.groupBy("mark").agg(F.first("spots").alias("spots")))

    spots = sets.select("mark", F.size("spots").alias("n"), F.explode("spots").alias("spot"))
    common = spots.groupBy("spot").agg(F.count("*").alias("sets"))
    rarest = Window.partitionBy("mark").orderBy("sets", "spot")
    placed = spots.join(common, "spot").withColumn("place", F.row_number().over(rarest))
    # Of n signatures, a similar set lacks too few to miss all of these.
    looked_up = placed.where((F.col("place") <= F.col("n") - F.ceil(F.col("n") * F.lit(least) - 1e-9) + 1) & (F.col("sets") > 1))
    # Ranges a little wider than the allowed ratio, so that rounding cannot put similar sizes two ranges apart.
    sizes = F.floor(F.log("n") / (math.log(1 / least) * 1.000001)).cast("int")
    looked_up = written(looked_up.select("mark", "n", "spot", "place", sizes.alias("sizes")))

    small = looked_up.withColumn("sizes", F.explode(F.array("sizes", F.col("sizes") + 1))).alias("small")
    large = looked_up.alias("large")
    needed = (F.col("small.n") + F.col("large.n")) * F.lit(least / (1 + least)) - 1e-9
    possible = F.least(F.col("small.n") - F.col("small.place"), F.col("large.n") - F.col("large.place")) + 1
    meet = (
        (F.col("small.spot") == F.col("large.spot"))
        & (F.col("small.sizes") == F.col("large.sizes"))
        & (F.struct("small.n", "small.mark") < F.struct("large.n", "large.mark"))
        & (possible >= needed)
    )
    pairs = small.join(large, meet).select(F.col("small.mark").alias("a"), F.col("large.mark").alias("b")).distinct()
    own, other = (sets.select(F.col("mark").alias(side), F.col("spots").alias(f"{side}_spots")) for side in "ab")
    compared = pairs.join(own, "a").join(other, "b").select("a", "b", likeness(F.col("a_spots"), F.col("b_spots")).alias("likeness"))
    return signed.select("id", "mark"), compared.where(F.col("likeness") >= least)
