"""Candidate generation for set similarity joins.

The candidate groups cover every similar pair and stay small even when sets share a template. Uses
the prefix and positional filters of Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near
Duplicate Detection" (2008).
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, sort_array, struct

from feedloom.operators.joins import lookup_join
from feedloom.sources.scratch import materialize


def groups_by_rare_shingles(shingles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (``group``, ``doc_id``) rows such that any pair meeting the threshold shares a group.

    ``shingles`` has one row per ``doc_id`` and ``shingle``, with the ``size`` of the shingle set.

    With each set sorted by ascending shingle frequency, the overlap of two sets is bounded by the
    suffix length (``rest``) of either, counted from their first common shingle. A set is added to a
    shingle's group only if that suffix is long enough to meet the threshold. Sets are therefore
    grouped by their non-template shingles, and by template shingles only if they have few others.
    """
    numerator, denominator = threshold.as_integer_ratio()
    shingle_counts = shingles.groupBy("shingle").count().where("count > 1")
    prefixes = materialize(
        lookup_join(shingles, shingle_counts, ["shingle"])
        .groupBy("doc_id", "size")
        .agg(
            sort_array(collect_list(struct("count", "shingle")), asc=False).alias(
                "shared"
            )
        )
        .selectExpr("doc_id", "size", "posexplode(shared.shingle) AS (commoner, group)")
        .selectExpr("doc_id", "size", "group", "commoner + 1L AS rest")
        .where(f"rest * {denominator} >= {numerator} * size")
    )

    def build_positional_filter(other_size_col: str) -> str:
        return f"rest * {numerator + denominator} >= {numerator} * (size + {other_size_col})"

    # The smaller set of a matching pair must pass the filter against a set of its own size.
    min_sizes = (
        prefixes.where(build_positional_filter("size"))
        .groupBy("group")
        .agg(F.min("size").alias("low"))
    )
    members = lookup_join(prefixes, min_sizes, ["group"]).where(
        build_positional_filter("low")
    )
    return _deduplicate_groups(
        materialize(members.select("group", "doc_id").distinct())
    )


def _deduplicate_groups(members: DataFrame) -> DataFrame:
    """Keep one group per distinct set of members, and drop single-member groups.

    Near duplicates share many rare shingles, so they produce many identical groups.
    """
    digests = (
        expr(f"bit_xor(xxhash64({seed}, doc_id)) AS digest_{seed}") for seed in (0, 1)
    )
    group_digests = members.groupBy("group").agg(count("*").alias("count"), *digests)
    by_digest = group_digests.where("count > 1").groupBy("digest_0", "digest_1")
    canonical_groups = by_digest.agg(F.min("group").alias("group")).select("group")
    return lookup_join(members, canonical_groups, ["group"], "left_semi")
