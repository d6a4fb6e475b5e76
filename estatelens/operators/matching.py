"""Matching listings to estates by text."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.parsing import strip_space
from estatelens.operators.analytics import title_tokens
from estatelens.operators.cleaning import distinct_documents, with_area
from estatelens.session import cut_lineage

LEADING_SPACE = r"(?U)^\s+"


def known_estate_names(raw: DataFrame) -> DataFrame:
    """Distinct estate names with surrounding white space (ASCII and full-width) removed."""
    return (
        raw.where(F.col("estateName").isNotNull())
        .select(strip_space("estateName").alias("name"))
        .where(F.col("name") != "")
        .distinct()
    )


def estate_for_untagged_listings(raw: DataFrame) -> DataFrame:
    """Recover the estate of observations without one: the longest known name the title starts with.

    A name that prefixes a title is no longer than the longest known name, so
    each title is cut into its prefixes up to that length (a bounded fan-out)
    and the prefixes are equi-joined with the name table, which has one row
    per estate name.  The longest match wins; titles without a match keep a
    null.  The comparison is exact and case-sensitive.
    """
    names = cut_lineage(known_estate_names(raw))
    longest = names.agg(F.max(F.length("name")).alias("m")).first()["m"] or 0
    docs = cut_lineage(
        distinct_documents(
            raw.where(F.col("estateName").isNull() & F.col("title").isNotNull()).select("_id", "link", "title")
        )
    )
    text = F.regexp_replace(F.col("title"), LEADING_SPACE, "")
    prefixes = docs.select(
        "_id", F.explode(F.sequence(F.lit(1), F.least(F.length(text), F.lit(longest)))).alias("k"), text.alias("_t")
    ).where(F.col("k") >= 1).select("_id", F.expr("substring(_t, 1, k)").alias("prefix"))
    hits = (
        prefixes.join(names, prefixes["prefix"] == names["name"])
        .groupBy(F.col("_id").alias("_hit_id"))
        .agg(F.max_by("name", F.length("name")).alias("matched"))
    )
    return docs.join(hits, docs["_id"] == hits["_hit_id"], "left").select("_id", "link", "title", "matched")


# Floor bands as the crawler writes them: low, middle and high floor.
FLOOR_BAND = r"^(低楼层|中楼层|高楼层)"
AREA_BIN_M2 = 10
# Fingerprints that one task holds in sorted order; each meets about ten others.
ORDERED_A_TASK = 25_000


def listing_fingerprint(listings: DataFrame) -> F.Column:
    """The feature tokens a listing is compared on: headline tokens plus its attributes.

    Estate, house type, floor band, 10 m² area bin and city enter as tagged
    tokens, so two listings are similar when they share many of them.
    """
    attrs = F.array(
        F.concat(F.lit("estate:"), F.coalesce(strip_space("estateName"), F.lit(""))),
        F.concat(F.lit("type:"), F.coalesce(F.col("houseType"), F.lit(""))),
        F.concat(F.lit("floor:"), F.coalesce(F.regexp_extract(F.col("floor"), FLOOR_BAND, 1), F.lit(""))),
        F.concat(F.lit("area:"), F.coalesce(F.floor(F.col("area_m2") / AREA_BIN_M2).cast("string"), F.lit(""))),
        F.concat(F.lit("city:"), F.coalesce(F.col("city"), F.lit(""))),
    )
    return F.array_sort(F.array_distinct(F.concat(title_tokens(F.coalesce("title", F.lit(""))), attrs)))


def _neighbours_in_order(prints: DataFrame, tables: int, hashes: int, reach: int, ranges: int | None = None) -> DataFrame:
    """Candidate pairs ``(a, b)`` of fingerprints that stand close together in some sorted order.

    Each of the ``tables`` orders sorts the fingerprints by ``hashes`` MinHash
    values, so those sharing many tokens share a long prefix and stand side by
    side.  The orders are cut into ``ranges`` of like size, whatever their values,
    and every fingerprint meets the ``reach`` next ones: the number of pairs grows
    with the number of fingerprints, however many share a token.
    """
    # City, type, floor band and a missing estate are too common to sort by.
    rare = F.filter("tokens", lambda t: ~t.rlike("^(type|floor|city):|^estate:$"))

    def minhash(table: int, i: int) -> F.Column:
        return F.array_min(F.transform(rare, lambda t: F.xxhash64(t, F.lit(table * hashes + i))))

    keys = F.array(*[F.array(*[minhash(t, i) for i in range(hashes)]) for t in range(tables)])
    order = ["table", "key", "rep"]
    item = F.struct(*prints.columns)
    spread = (
        prints.select("*", F.posexplode(keys).alias("table", "key"))
        .repartitionByRange(*([ranges] if ranges else []), *order)
        .withColumn("range", F.spark_partition_id())
    )
    following = Window.partitionBy("range", "table").orderBy("key", "rep").rowsBetween(1, reach)
    met = spread.withColumn("met", F.collect_list(item).over(following))
    pairs = met.select(item.alias("a"), F.explode("met").alias("b"))
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def similar_listings(
    current: DataFrame, k: int = 5, tables: int = 16, hashes: int = 4, reach: int = 5
) -> DataFrame:
    """For each current listing, the ``k`` most similar other fingerprints, found approximately.

    Listings with identical fingerprints are one item, shown by one link and
    their number (``similar_count``), so copies of one home never form pairs.
    A listing's own copies come first, then the fingerprints with the highest
    Jaccard similarity among those that stand close to it in some MinHash
    order.  More fingerprints are compared by more tasks, not by larger ones.
    Every listing with a link has a row; where it is the only one, the similar
    link is null.
    """
    rows = cut_lineage(
        with_area(current.where(F.col("link").isNotNull())).select("link", listing_fingerprint(current).alias("tokens"))
    )
    prints = cut_lineage(
        rows.groupBy("tokens").agg(
            F.min("link").alias("rep"), F.max("link").alias("other"), F.count(F.lit(1)).alias("copies")
        )
    )
    shared = F.size(F.array_intersect("a.tokens", "b.tokens"))
    similarity = shared / (F.size("a.tokens") + F.size("b.tokens") - shared)
    tasks = max(1, math.ceil(prints.count() * tables / ORDERED_A_TASK))
    scored = (
        _neighbours_in_order(prints.select("rep", "tokens", "copies"), tables, hashes, reach, tasks)
        .select(F.col("a.rep").alias("own"), "b.rep", "b.copies", similarity.alias("similarity"))
        .repartition(tasks, "own")
        .dropDuplicates(["own", "rep"])
    )
    rank = F.row_number().over(Window.partitionBy("own").orderBy(F.col("similarity").desc(), "rep"))
    best = scored.withColumn("place", rank).where(F.col("place") <= k)
    found = best.groupBy("own").agg(
        F.sort_array(F.collect_list(F.struct("place", F.col("rep").alias("link"), "similarity", "copies"))).alias("found")
    )
    item = "struct<place:int,link:string,similarity:double,copies:bigint>"
    copy = F.struct(
        F.lit(0), F.when(F.col("link") == F.col("rep"), F.col("other")).otherwise(F.col("rep")), F.lit(1.0), F.col("copies") - 1
    ).cast(item)
    ranked = F.concat(
        F.when(F.col("copies") > 1, F.array(copy)).otherwise(F.array().cast(f"array<{item}>")),
        F.coalesce("found", F.array().cast(f"array<{item}>")),
    )
    return (
        rows.join(prints, "tokens")
        .join(found, F.col("rep") == F.col("own"), "left")
        .select("link", F.posexplode_outer(F.slice(ranked, 1, k)).alias("place", "s"))
        .select(
            "link",
            (F.coalesce("place", F.lit(0)) + 1).alias("rank"),
            F.col("s.link").alias("similar_link"),
            "s.similarity",
            F.col("s.copies").alias("similar_count"),
        )
    )


# ---------------------------------------------------------------- misspelt estate names


def _shorter_by_one(name: F.Column) -> F.Column:
    """``name`` without each of its characters in turn."""
    rest = F.char_length(name)
    return F.transform(
        F.sequence(F.lit(1), F.greatest(rest, F.lit(1))), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, rest))
    )


def _deletions(names: DataFrame, column: str, edits: int) -> DataFrame:
    """Every form that a name takes when up to ``edits`` characters are left out."""
    forms = [F.array(column)]
    for _ in range(edits):
        forms.append(F.flatten(F.transform(forms[-1], _shorter_by_one)))
    return names.select(column, F.explode(F.array_distinct(F.concat(*forms))).alias("form"))


def _closest(names: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """Known names at distance ``edits`` of names that have none nearer: how many, and the lowest."""
    pairs = _deletions(names, "estateName", edits).join(_deletions(known, "name", edits), "form").select("estateName", "name").distinct()
    return (
        pairs.where(F.levenshtein("estateName", "name") == edits)
        .groupBy("estateName")
        .agg(F.lit(edits).alias("distance"), F.count("*").alias("candidates"), F.min("name").alias("suggestion"))
    )


def estate_name_corrections(used: DataFrame, directory: DataFrame) -> DataFrame:
    """The directory name that each unknown name in ``used(estateName)`` most likely means.

    Two names within two edits of each other have a form in common once up to
    two characters are left out of each, so an equi-join on these forms finds all
    pairs worth comparing.  Names one edit away are looked for first; only what
    is left is compared further.  A name has forms in the order of its squared
    length.
    """

    def distinct(names: DataFrame, column: str, alias: str) -> DataFrame:
        return names.select(strip_space(column).alias(alias)).where(F.col(alias) != "").distinct()

    known = cut_lineage(distinct(directory, "name", "name"))
    unknown = cut_lineage(distinct(used, "estateName", "estateName").join(known, F.col("estateName") == F.col("name"), "left_anti"))
    near = cut_lineage(_closest(unknown, known, 1))
    found = near.unionByName(_closest(unknown.join(near, "estateName", "left_anti"), known, 2))
    return unknown.join(found, "estateName", "left").select(
        "estateName", "distance", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), "suggestion"
    )
