"""Country search: resolve typed terms against the country index.

A term is trimmed of Unicode white space and lower-cased. It resolves to the
first index country whose lower-cased name equals it, else to the first
whose lower-cased name starts with it, in index order. No Unicode
normalisation is applied, so decomposed accents do not match composed names.

Prefix matching is turned into an equi-join: every index name is expanded
into its prefixes (bounded by the name's length), and for each prefix the
best country is chosen once by aggregation. Each term then needs a single
hash-join probe on its normalised text, with no nested loop over the index
and no per-term ranking. Where every single term is asked for, a term that is very common (one word typed by a
large share of users) is a hot key on the term side only; the prefix side has
one row per key, so adaptive skew handling can split it freely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aviolake.functions import strip_unicode
from aviolake.operators.reports import index_order_key


def normalise_term(term: Column | str) -> Column:
    """Trim Unicode white space, lower-case; empty text becomes null."""
    q = F.lower(strip_unicode(term))
    return F.when(q != "", q)


def best_match_per_prefix(index: DataFrame) -> DataFrame:
    """For every prefix of every indexed name: the country a term equal to it resolves to."""
    named = index.where(F.col("origin_country").isNotNull()).select(
        "origin_country", F.lower("origin_country").alias("lname"), index_order_key().alias("order_key")
    )
    prefixes = named.select(
        "origin_country",
        "lname",
        "order_key",
        F.explode(
            F.expr("transform(sequence(1, char_length(lname)), k -> substring(lname, 1, k))")
        ).alias("prefix"),
    ).where(F.char_length("lname") > 0)
    ranked = prefixes.groupBy("prefix").agg(
        F.min(
            F.struct(
                (F.col("prefix") != F.col("lname")).alias("not_exact"),
                F.col("order_key"),
                F.col("origin_country"),
            )
        ).alias("best")
    )
    return ranked.select(
        "prefix",
        F.col("best.origin_country").alias("matched_country"),
        F.when(F.col("best.not_exact"), F.lit("prefix")).otherwise(F.lit("exact")).alias("match_kind"),
    )


def country_lookup(terms: DataFrame, index: DataFrame) -> DataFrame:
    """One row per term: the country it resolves to and how (``exact``/``prefix``), or nulls."""
    best = best_match_per_prefix(index)
    typed = terms.select("term_id", normalise_term("term").alias("q"))
    return typed.join(best, typed["q"] == best["prefix"], "left").select("term_id", "matched_country", "match_kind")


def unmatched_search_terms(terms: DataFrame, index: DataFrame) -> DataFrame:
    """Normalised texts that resolve to no country, with how often and when they were typed.

    Equal texts are counted first, so one that half of all users type is a single row when it is resolved.
    """
    typed = terms.select("searched_at", normalise_term("term").alias("q")).where(F.col("q").isNotNull())
    counted = typed.groupBy("q").agg(
        F.count(F.lit(1)).alias("searches"),
        F.min("searched_at").alias("first_seen"),
        F.max("searched_at").alias("last_seen"),
    )
    return counted.join(best_match_per_prefix(index).select(F.col("prefix").alias("q")), "q", "left_anti")
