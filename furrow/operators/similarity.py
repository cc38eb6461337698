"""Exact similarity links without all-pairs comparison.

Block names: two names are linked when their letter-only forms are equal
or one edit (insert, delete, replace) apart.  Links are built from keys
that are exact by construction: names point at their form; a form points
at each (position, form without that position) key, which only
same-length forms that differ at most at that position share (a replace);
a form links to an existing form equal to it minus one character (an
insert or delete).  Names with equal forms share the form, so components
are computed over forms; they are exactly the components of the link
relation, and every step is a join or projection that grows linearly with
the number of names.

Answer texts: two texts are linked when the Jaccard similarity of their
word sets is at least a threshold.  Identical word sets share a set node;
distinct sets become candidates only when they share a token of their
prefix (tokens ordered rarest first; Chaudhuri et al., ICDE 2006) and
their sizes are compatible, and candidates are verified exactly.  Sets that
meet at a common token must share further ones too.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import letters_only, words
from ..session import checkpoint_root
from .components import connected_components


def edit_link_graph(names: DataFrame) -> tuple[DataFrame, DataFrame,
                                                  DataFrame]:
    """(name -> form node, form nodes, edges) linking letter forms that are
    one edit apart.  Names with equal forms share the form node, so the
    components are computed over forms only.  ``names`` has one string
    column ``name``."""
    named = names.select("name", letters_only("name").alias("_f"))
    forms = named.select("_f").distinct()
    name_form = named.select("name", F.concat(F.lit("b:"), "_f").alias("node"))
    positions = forms.where(F.length("_f") > 0).select(
        "_f", F.explode(F.sequence(F.lit(0), F.length("_f") - 1)).alias("_p"))
    dropped = positions.select(
        "_f", "_p",
        F.concat(F.expr("substring(_f, 1, _p)"),
                 F.expr("substring(_f, _p + 2)")).alias("_d"))
    replace_edges = dropped.select(
        F.concat(F.lit("b:"), "_f").alias("u"),
        F.concat(F.lit("c:"), F.col("_p").cast("string"), F.lit(":"), "_d")
        .alias("v"))
    targets = forms.select(F.col("_f").alias("_g"))
    delete_edges = (dropped.select("_f", "_d").distinct()
                    .join(targets, F.col("_d") == F.col("_g"))
                    .select(F.concat(F.lit("b:"), "_f").alias("u"),
                            F.concat(F.lit("b:"), "_g").alias("v")))
    form_nodes = forms.select(F.concat(F.lit("b:"), "_f").alias("node"))
    return name_form, form_nodes, replace_edges.unionByName(delete_edges)


def name_clusters(names: DataFrame) -> DataFrame:
    """(name, cluster_id): cluster_id is the smallest name (binary order)
    of the name's component."""
    name_form, form_nodes, edges = edit_link_graph(names)
    comp = connected_components(form_nodes, edges)
    named = name_form.join(comp, "node").select("name", "component")
    first = named.groupBy("component").agg(F.min("name").alias("cluster_id"))
    return named.join(first, "component").select("name", "cluster_id")


def _candidates(sets: DataFrame, threshold: Fraction, levels: int,
                group_limit: int) -> DataFrame:
    """Pairs (_a, _b) of word sets that may reach the threshold.

    ``sets`` has _sid, _n (words in the set), _prefix (length of its prefix)
    and _order (its words, rarest first).  Similar sets share their first k
    common words within the first _prefix + k - 1 words of both, for every k up
    to the words they must share.  So sets meet at their first common word; where
    more than ``group_limit`` sets have it, at their first two; and so on up to
    ``levels`` words.
    """
    keys = sets.select("_sid", "_n", "_prefix", "_order", F.posexplode(
        F.slice("_order", F.lit(1), F.col("_prefix"))).alias("_at", "_key"))
    groups = []
    for level in range(1, levels):
        hot = (keys.groupBy("_key").agg(F.count(F.lit(1)).alias("_sets"))
               .where(F.col("_sets") > group_limit).select("_key"))
        groups.append(keys.join(hot, "_key", "left_anti")
                      .select("_sid", "_n", "_key"))
        later = F.slice("_order", F.col("_at") + 2,
                        F.col("_prefix") + level - F.col("_at") - 1)
        keys = (keys.join(hot, "_key", "left_semi")
                .select("_sid", "_n", "_prefix", "_order", "_key", "_at",
                        F.posexplode(later).alias("_next", "_word"))
                .select("_sid", "_n", "_prefix", "_order",
                        (F.col("_at") + F.col("_next") + 1).alias("_at"),
                        F.concat_ws(" ", "_key", "_word").alias("_key")))
    groups.append(keys.select("_sid", "_n", "_key"))
    members = reduce(DataFrame.unionByName, groups)
    num, den = F.lit(threshold.numerator), F.lit(threshold.denominator)
    a = members.select("_key", F.col("_sid").alias("_a"),
                       F.col("_n").alias("_na"))
    b = members.select("_key", F.col("_sid").alias("_b"),
                       F.col("_n").alias("_nb"))
    return (a.join(b, "_key")
            .where((F.col("_a") < F.col("_b"))
                   & (den * F.col("_nb") >= num * F.col("_na"))
                   & (den * F.col("_na") >= num * F.col("_nb")))
            .select("_a", "_b").distinct())


def _word_sets(texts: DataFrame, threshold: Fraction, min_words: int,
               levels: int) -> tuple[DataFrame, DataFrame]:
    """(text, _sid) of the texts with enough words, and their distinct word
    sets, as :func:`_candidates` takes them, with all words as _set."""
    tok = texts.select("text", words("text").alias("_w"))
    tok = tok.where(F.size("_w") >= min_words).select(
        "text", F.array_sort(F.array_distinct("_w")).alias("_set"))
    tok = tok.withColumn("_sid", F.sha2(F.array_join("_set", " "), 256))
    sets = tok.select("_sid", "_set").dropDuplicates(["_sid"])
    exploded = sets.select("_sid", F.explode("_set").alias("_t"))
    freq = exploded.groupBy("_t").agg(F.count(F.lit(1)).alias("_df"))
    ordered = (exploded.join(freq, "_t").groupBy("_sid")
               .agg(F.array_sort(F.collect_list(F.struct("_df", "_t")))
                    .alias("_all")))
    # |x| - ceil(t|x|) + 1, in integers so rounding never shortens it.
    num, den = F.lit(threshold.numerator), F.lit(threshold.denominator)
    size = F.size("_all")
    prefix = (size - F.floor((num * size + den - 1) / den) + 1).cast("int")
    return tok.select("text", "_sid"), ordered.select(
        "_sid", size.alias("_n"), prefix.alias("_prefix"),
        F.slice(F.col("_all._t"), F.lit(1), prefix + levels - 1)
        .alias("_order"),
        F.array_sort(F.col("_all._t")).alias("_set"))


def jaccard_clusters(texts: DataFrame, threshold: float = 0.8,
                     min_words: int = 3, group_limit: int = 200) -> DataFrame:
    """(text, cluster_id, size) for texts whose word sets are linked by
    Jaccard similarity >= threshold, in components of two or more texts.
    ``texts`` has one string column ``text`` (distinct values).  Words shared
    by more than ``group_limit`` word sets are compared together with further
    words; this changes the work, not the result."""
    frac = Fraction(threshold).limit_denominator(10_000)
    num, den = F.lit(frac.numerator), F.lit(frac.denominator)
    # Different sets that are similar share at least t / (1 - t) words.
    levels = 1 if frac == 1 else max(1, ceil(frac / (1 - frac)))
    checkpoint_root(texts.sparkSession)
    tok, sets = _word_sets(texts, frac, min_words, levels)
    sets = sets.checkpoint()
    cand = _candidates(sets, frac, levels, group_limit)
    sa = sets.select(F.col("_sid").alias("_a"), F.col("_set").alias("_sa"))
    sb = sets.select(F.col("_sid").alias("_b"), F.col("_set").alias("_sb"))
    inter = F.size(F.array_intersect("_sa", "_sb"))
    union = F.size("_sa") + F.size("_sb") - inter
    verified = (cand.join(sa, "_a").join(sb, "_b")
                .where(den * inter >= num * union)
                .select(F.concat(F.lit("s:"), "_a").alias("u"),
                        F.concat(F.lit("s:"), "_b").alias("v")))
    # Texts with the same word set share its node; components are computed
    # over word sets only.
    set_nodes = sets.select(F.concat(F.lit("s:"), "_sid").alias("node"))
    comp = connected_components(set_nodes, verified)
    text_node = tok.select("text", F.concat(F.lit("s:"), "_sid").alias("node"))
    named = text_node.join(comp, "node").select("text", "component")
    stats = (named.groupBy("component")
             .agg(F.min("text").alias("cluster_id"),
                  F.count(F.lit(1)).alias("size")))
    return (named.join(stats, "component").where(F.col("size") >= 2)
            .select("text", "cluster_id", "size"))
