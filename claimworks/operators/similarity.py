"""Fuzzy matching of patient names, using blocking to avoid comparing all pairs."""

from __future__ import annotations

from datetime import date
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.functions.parsing import normalize_text
from claimworks.operators.rows import broadcast_if_small
from claimworks.operators.skew import with_group_min_key
from claimworks.session import shuffle_partitions
from claimworks.sources.storage import checkpoint

# Sentinel entered at registration when the birth date is unknown.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)

_MAX_EDITS = 2
# The ways in which two edits can change the lengths of two segments without shortening the name.
_GAP_LENGTH_DELTAS = ((0, 0), (1, -1), (-1, 1), (1, 0), (0, 1), (2, 0), (1, 1), (0, 2))
_SEGMENT_COUNT = 5
_PATIENTS_PER_TILE = 1_000
_NAMES_PER_BUCKET = 256


class _SignatureGaps(NamedTuple):
    """The two segment ranges omitted from a signature, and the change in length of each."""

    from1: int
    to1: int
    growth1: int
    from2: int
    to2: int
    growth2: int

    @classmethod
    def of(cls, first: int, second: int, growth1: int, growth2: int) -> _SignatureGaps:
        """Build the gaps for two segments, merging adjacent ones to avoid duplicate signatures."""
        if second == first + 1:
            return cls(first, second + 1, growth1 + growth2, second + 1, second + 1, 0)
        return cls(first, first + 1, growth1, second, second + 1, growth2)


def find_similar_patients(patients: DataFrame, crowded_above: int = 128) -> DataFrame:
    """Return all patient pairs with the same birth date and names within edit distance two.

    Names are deduplicated, then compared only with candidates. For a birth date with up to
    `crowded_above` names, candidates are the names of similar length. Above that threshold they
    must also share a signature. Every similar pair shares one, so there are no false negatives.
    """
    full_name = F.concat(
        normalize_text("first_name"), F.lit(" "), normalize_text("last_name")
    )
    normalized = patients.filter(
        F.col("date_of_birth") != PLACEHOLDER_BIRTH_DATE
    ).select("patient_key", "date_of_birth", full_name.alias("name"))
    members = checkpoint(
        with_group_min_key(
            normalized,
            ["date_of_birth", "name"],
            "patient_key",
            leader="name_key",
            size="copies",
        ).withColumn("tiles", F.ceil(F.col("copies") / _PATIENTS_PER_TILE))
    )
    names = members.filter("patient_key = name_key").withColumn(
        "id", F.struct("name_key", "tiles")
    )
    exact_matches = names.filter("copies > 1").selectExpr(
        "id AS one", "id AS other", "0 AS edit_distance"
    )
    return _expand_to_patient_pairs(
        _find_similar_names(names, crowded_above).unionByName(exact_matches), members
    )


def _find_similar_names(names: DataFrame, crowded_above: int) -> DataFrame:
    """Return `(one, other, edit_distance)` for each pair of similar, non-identical names."""
    blocks = names.groupBy("date_of_birth").agg(
        (F.count("*") > crowded_above).alias("crowded")
    )
    names = names.join(broadcast_if_small(checkpoint(blocks)), "date_of_birth")
    signatures = _split_large_buckets(
        _generate_signatures(names, False).union(_generate_signatures(names, True))
    )
    shorter, longer = (
        signatures.filter(predicate)
        .select("signature", "id", "date_of_birth", "name")
        .toDF(*columns)
        for predicate, columns in (
            ("NOT as_longer", ("signature", "one", "born", "one_name")),
            ("as_longer", ("signature", "other", "born", "other_name")),
        )
    )
    # Levenshtein exits early and returns -1 when the distance exceeds the threshold.
    distance = F.levenshtein("one_name", "other_name", _MAX_EDITS)
    return (
        shorter.join(longer, ["signature", "born"])
        .filter(
            "length(one_name) < length(other_name) OR one.name_key < other.name_key"
        )
        .select("one", "other", distance.alias("edit_distance"))
        .filter("edit_distance > 0")
        .distinct()
    )


def _generate_signatures(names: DataFrame, as_longer: bool) -> DataFrame:
    """Return one row per name and blocking signature, for the shorter or longer side of a pair.

    The shorter name is split into five segments. Two edits affect at most two of them, so the
    other three appear unchanged in the longer name, offset by the edited segments' length changes.
    A signature hashes the name with two segments omitted; the longer side enumerates every possible
    length change. Birth dates not flagged `crowded` omit all segments and block on length alone.
    """
    length_deltas = _GAP_LENGTH_DELTAS if as_longer else [(0, 0)]
    segment_pairs = list(combinations(range(_SEGMENT_COUNT), 2))
    selective_gaps = {
        _SignatureGaps.of(*pair, *deltas)
        for pair in segment_pairs
        for deltas in length_deltas
    }
    length_only_gaps = {
        _SignatureGaps(
            0, _SEGMENT_COUNT, sum(deltas), _SEGMENT_COUNT, _SEGMENT_COUNT, 0
        )
        for deltas in length_deltas
    }

    def to_array(gap_options: set[_SignatureGaps]) -> Column:
        return F.expr(
            f"array({', '.join(f'struct{tuple(gaps)}' for gaps in sorted(gap_options))})"
        )

    def offset_sql(segment: str) -> str:
        return f"CAST(shorter_length * {segment} div {_SEGMENT_COUNT} AS INT)"

    gap_array = F.when(F.col("crowded"), to_array(selective_gaps)).otherwise(
        to_array(length_only_gaps)
    )
    signature_sql = f"""xxhash64(
        date_of_birth, shorter_length, from1, to1, from2, to2,
        substring(name, 1, {offset_sql("from1")}),
        substring(name, {offset_sql("to1")} + growth1 + 1, {offset_sql("from2")} - {offset_sql("to1")}),
        substring(name, {offset_sql("to2")} + growth1 + growth2 + 1))"""
    omitted_sql = f"""concat(
        substring(name, {offset_sql("from1")} + 1, {offset_sql("to1")} - {offset_sql("from1")} + growth1),
        substring(name, {offset_sql("from2")} + growth1 + 1,
            {offset_sql("to2")} - {offset_sql("from2")} + growth2))"""
    return (
        names.select("*", F.inline(gap_array).alias(*_SignatureGaps._fields))
        .withColumn("shorter_length", F.expr("length(name) - growth1 - growth2"))
        .withColumns({"signature": F.expr(signature_sql), "rest": F.expr(omitted_sql)})
        .withColumn("as_longer", F.lit(as_longer))
        .select(
            "signature", "id", "date_of_birth", "name", "as_longer", "crowded", "rest"
        )
    )


def _split_large_buckets(signatures: DataFrame) -> DataFrame:
    """Refine the signatures of oversized buckets using the substring in which their names differ.

    That substring is the text omitted from the signature, minus the bucket's common prefix and
    suffix. Two strings within edit distance two become equal after at most two deletions from
    each, so every such deletion variant yields a new signature.
    """

    def common_prefix_length_sql(left: str, right: str) -> str:
        lengths = f"sequence(0, least(length({left}), length({right})))"
        return f"size(filter({lengths}, n -> left({left}, n) = left({right}, n))) - 1"

    bucket_sizes = signatures.filter("crowded").groupBy("signature").count()
    large_buckets = checkpoint(
        bucket_sizes.filter(F.col("count") > _NAMES_PER_BUCKET).select("signature")
    )
    if large_buckets.isEmpty():
        return signatures
    large_buckets = broadcast_if_small(large_buckets)
    large_bucket_rows = checkpoint(
        signatures.join(large_buckets, "signature", "left_semi")
    )
    affix_lengths = (
        large_bucket_rows.groupBy("signature")
        .agg(
            *alias_columns(
                low=F.min("rest"), high=F.max("rest"), shortest=F.min(F.length("rest"))
            ),
            *alias_columns(
                low_end=F.min(F.reverse("rest")), high_end=F.max(F.reverse("rest"))
            ),
            F.bool_and("as_longer").alias("is_one_sided"),
        )
        .filter("NOT is_one_sided")
        .selectExpr(
            "signature",
            f"{common_prefix_length_sql('low', 'high')} AS head",
            f"least({common_prefix_length_sql('low_end', 'high_end')}, shortest - head) AS tail",
        )
    )
    # Deleting at the position just past the end of the string is a no-op.
    refined = (
        large_bucket_rows.join(
            broadcast_if_small(checkpoint(affix_lengths)), "signature"
        )
        .repartition(shuffle_partitions(signatures.sparkSession), "id")
        .withColumn(
            "rest", F.expr("substring(rest, head + 1, length(rest) - head - tail)")
        )
        .withColumn("cut", F.expr("explode(sequence(1, length(rest) + 1))"))
        .withColumn("rest", F.expr("overlay(rest, '', cut, 1)"))
        .withColumn("last", F.length("rest") + 1)
        .withColumn("next_cut", F.expr("explode(sequence(least(cut, last), last))"))
        .withColumn(
            "signature", F.expr("xxhash64(signature, overlay(rest, '', next_cut, 1))")
        )
    )
    small_bucket_rows = signatures.join(large_buckets, "signature", "left_anti")
    return small_bucket_rows.unionByName(
        _tile_large_buckets(refined).select(signatures.columns)
    )


def _tile_large_buckets(signatures: DataFrame) -> DataFrame:
    """Salt buckets that are still oversized. Their names are too similar to prune further."""
    counts = signatures.filter("NOT as_longer").groupBy("signature").count()
    tile_counts = counts.select(
        "signature", F.ceil(F.col("count") / _NAMES_PER_BUCKET).alias("parts")
    )
    tiles_sql = (
        "if(as_longer, sequence(0, parts - 1), array(pmod(xxhash64(id), parts)))"
    )
    return (
        signatures.join(
            broadcast_if_small(checkpoint(tile_counts.filter("parts > 1"))),
            "signature",
            "left",
        )
        .fillna(1, "parts")
        .withColumn("tile", F.explode(F.expr(tiles_sql)))
        .withColumn("signature", F.xxhash64("signature", "tile"))
    )


def _expand_to_patient_pairs(name_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand name pairs to patient pairs, splitting same-name groups into bounded tiles."""
    tiled = members.select(
        "name_key",
        F.pmod(F.xxhash64("patient_key"), "tiles").alias("tile"),
        "patient_key",
    )
    pairs = name_pairs
    for side in ("one", "other"):
        pairs = pairs.selectExpr(
            "*",
            f"{side}.name_key AS {side}_key",
            f"explode(sequence(0, {side}.tiles - 1)) AS {side}_tile",
        )
    for side in ("one", "other"):
        join_keys = [f"{side}_key", f"{side}_tile"]
        pairs = pairs.join(tiled.toDF(*join_keys, f"{side}_patient"), join_keys)
    return pairs.filter("one_key != other_key OR one_patient < other_patient").select(
        F.least("one_patient", "other_patient").alias("patient_key"),
        F.greatest("one_patient", "other_patient").alias("other_patient_key"),
        "edit_distance",
    )
