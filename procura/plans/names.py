"""Clusters of near-identical supplier names.

Two normalised names are linked when their edit distance (single code point
insertions, deletions, substitutions) is at most 1; clusters are the
connected components of the links, labelled by their smallest name.

No pair of names is ever enumerated.  Each name emits its deletion variants
(the name with one code point removed, tagged with the position):

* names sharing a (variant, position) are one substitution apart, so each
  of them is linked to the smallest of the group (a star keeps the group
  connected with one edge per name);
* a variant equal to another name is an insertion/deletion link.

The links are written once; components then come from rounds that end when the
links are stars, however long the chains are.  What a round leaves is written
and read back, so that Spark plans the next one with its real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions.text import normalised_name
from procura.operators.components import connected_components
from procura.sources.storage import store


def distinct_names(captured_invoices: DataFrame) -> DataFrame:
    return (
        captured_invoices.select(normalised_name("creditor_name").alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )


def _deletions(names: DataFrame) -> DataFrame:
    """(name, pos, variant): the name with the code point at ``pos`` removed."""
    return names.where(F.length("name") > 0).select(
        "name",
        F.posexplode(
            F.expr("transform(sequence(1, char_length(name)), "
                   "i -> concat(substring(name, 1, i - 1), substring(name, i + 1)))")
        ).alias("pos", "variant"),
    )


def links(names: DataFrame) -> DataFrame:
    dels = _deletions(names)
    # Substitutions: same variant at the same position -> star to the group's minimum.
    group_min = dels.groupBy("variant", "pos").agg(F.min("name").alias("hub"))
    subst = dels.join(group_min, ["variant", "pos"]).where(F.col("name") != F.col("hub")).select(
        F.col("name").alias("a"), F.col("hub").alias("b")
    )
    # Insertions / deletions: a variant that is itself a name.
    indel = dels.join(names.select(F.col("name").alias("variant")), "variant").select(
        F.col("name").alias("a"), F.col("variant").alias("b")
    )
    return subst.unionByName(indel)


def creditor_name_clusters(captured_invoices: DataFrame) -> DataFrame:
    """One row per distinct normalised supplier name: its cluster label and size."""
    names = store(distinct_names(captured_invoices), "supplier_names")
    linked = connected_components(links(names)).withColumnRenamed("node", "name")
    labels = store(names.join(linked, "name", "left").select("name", F.coalesce("component", "name").alias("cluster")),
                   "supplier_clusters")
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster").select("name", "cluster", "size")
