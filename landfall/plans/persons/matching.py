"""Probabilistic record linkage on traveller attributes and travel dates, without using identifiers.

Each entry is matched to the most likely earlier trip in its cohort, using blocking to avoid enumerating
all pairs. The odds decay with the time gap and otherwise depend only on whether each comparison field of
the earlier trip is equal, null or different (the lowest odds). An entry therefore probes one block for each
combination of equal, null and wildcard fields. The latest trip in a block is at least as likely as any that
differs on all of the block's wildcard fields, so the best match overall is the latest trip of some block.
The remaining candidates that meet the score threshold are found by a range join on block and date, with
the lookback bounded by the block's odds.

Links never cross cohorts, so the entries are materialized once, bucketed by cohort, and each task searches
one bucket. This avoids shuffling entries and writing ids, blocks and pairs to disk. A cohort too large for
one task is split and matched with window functions and joins.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.operators.components import find_roots
from landfall.operators.ordering import with_position
from landfall.plans.cleaning.inputs import Inputs
from landfall.plans.persons.cohort_search import CohortSearch, score, rebatch_by_cohort
from landfall.runtime import (
    materialize,
    materialize_bucketed,
    register_pickle_by_value,
    create_local_df,
)
from landfall.schemas import schema

_COHORT_KEY = ["origin", "residence", "born", "visa"]
# Trips per span, the partitioning unit that spreads a large cohort across tasks. Does not affect results.
_SPAN_TRIPS = 2048
# Entry count above which a cohort is split, and the target group size. Neither affects results.
_LARGE_COHORT_ENTRIES = 500_000
_ENTRIES_PER_GROUP = 10_000
# Frequency lookups with up to this many rows are broadcast; larger ones use a shuffle join.
_BROADCAST_COUNTS = 500_000

# Fields that may change between trips. Each maps to its repeat rate (how often a person habitually reuses
# the value) and the column to group by when estimating how often unrelated travellers agree by chance.
_COMPARISON_FIELDS = {
    "gender": (0.99, "visa"),
    "port": (0.5, "origin"),
    "airline": (0.3, "origin"),
    "destination": (0.1, "port"),
}
_FREQUENCY_KEYS = {
    "n_home": ("origin", "residence"),
    "n_cohort": ("born", "visa"),
    **{
        f"n_{field}": (group_col, field)
        for field, (_, group_col) in _COMPARISON_FIELDS.items()
    },
    **{
        f"n_of_{group_col}": (group_col,)
        for _, group_col in _COMPARISON_FIELDS.values()
    },
}
# Odds penalty: a trip contained in another with the same attributes shows that several persons share them.
_CONFLICT_ODDS = 0.1
_SCORE_SQL = "1 - 1 / (1 + odds)"
_MATCHES_SCHEMA = schema(
    entry_id="string",
    person_id="string",
    best_score="double",
    score="double",
    contested="boolean",
)

# Enriches a subset of trips with the dataset-wide frequencies of their attribute values.
FrequencyLookup = Callable[[DataFrame], DataFrame]


def resolve_persons(
    entries: DataFrame, typical_gap_days: float = 140, min_score: float = 0.5
) -> DataFrame:
    """Assign every entry an ``entry_id``, shared only by exact duplicates, and a ``person_id``.

    ``best_score`` is the match probability of the most likely earlier trip with the same origin, residence,
    birth year and visa. It is null only if there is no arrival date or no such trip. If a higher-scoring
    pair takes that trip, the entry falls back to its next best candidate, down to ``min_score``, skipping
    trips that start on the same day or contain its stay. ``score`` is the probability of the accepted link.
    ``contested`` flags a trip that several entries competed for, and those entries. ``person_id`` is the
    ``entry_id`` of the person's first entry.
    """
    # JSON includes column names, so swapping a value with an adjacent null changes the hash.
    row_hash = F.sha2(F.to_json(F.struct(*entries.columns)), 256).substr(1, 32)
    # The ids take more space than the entries, so compute them on demand instead of materializing them.
    records, large_cohorts = _bucket_by_cohort(entries, row_hash)
    with_ids = records.drop("_group").withColumn("entry_id", row_hash)
    features = _build_weighted_features(records, row_hash)
    add_frequencies = _build_frequency_lookup(features)
    cohorts = _summarise_cohorts(features)

    # The inner join keeps only the groups that are complete cohorts.
    offsets = cohorts.selectExpr("cohort AS _group", "first_position").hint(
        "shuffle_hash"
    )
    small_entries = _filter_dated_records(records).join(offsets, "_group")
    keyed_entries = small_entries.withColumns(
        {"cohort": F.col("_group"), "entry_id": row_hash}
    )
    matches = _match_small_cohorts(
        add_frequencies(keyed_entries), entries.columns, typical_gap_days, min_score
    )
    if not large_cohorts.isEmpty():
        large_entries = (
            _filter_dated_records(with_ids)
            .withColumn("cohort", _cohort_key())
            .join(F.broadcast(large_cohorts), "cohort", "semi")
        )
        large_matches = _match_large_cohorts(
            _assign_positions(_build_trips(large_entries, add_frequencies), cohorts),
            typical_gap_days,
            min_score,
        )
        matches = matches.union(
            large_entries.join(large_matches, "entry_id").select(*matches.columns)
        )

    defaults = {"person_id": F.col("entry_id"), "contested": F.lit(False)}
    return matches.unionByName(
        with_ids.where("arrived_on IS NULL").withColumns(defaults),
        allowMissingColumns=True,
    )


def _filter_dated_records(records: DataFrame) -> DataFrame:
    return records.where("arrived_on IS NOT NULL").withColumn("born", _birth_year())


def _birth_year() -> Column:
    return F.expr("year(arrived_on) - bigint(age)")


def _cohort_key() -> Column:
    return F.to_json(F.struct(*_COHORT_KEY)).alias("cohort")


def _bucket_by_cohort(
    entries: DataFrame, row_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the entries bucketed by ``_group``, and each ``cohort`` too large for a single group.

    Large cohorts and undated entries are salted by row hash, which keeps exact duplicates in one group.
    """
    is_dated = F.expr("arrived_on IS NOT NULL")
    sizes = _filter_dated_records(entries).groupBy(*_COHORT_KEY).count()
    large_cohorts = materialize(
        sizes.where(f"count > {_LARGE_COHORT_ENTRIES}").select(_cohort_key())
    )
    n_entries = entries.count()
    large_flags = F.broadcast(
        large_cohorts.selectExpr("cohort AS _group", "true AS _is_large")
    )
    flagged = (
        entries.withColumn("born", _birth_year())
        .withColumn("_group", _cohort_key())
        .join(large_flags, "_group", "left")
    )
    salt = F.pmod(F.xxhash64(row_hash), n_entries // _ENTRIES_PER_GROUP + 1).cast(
        "string"
    )
    group = (
        F.when(is_dated & F.isnull("_is_large"), F.col("_group"))
        .otherwise(salt)
        .alias("_group")
    )
    return (
        materialize_bucketed(
            flagged.select(*entries.columns, group), "_group", n_entries
        ),
        large_cohorts,
    )


def _build_weighted_features(records: DataFrame, row_hash: Column) -> DataFrame:
    """Return the features of dated entries, with a ``weight`` that sums to 1 per distinct entry."""
    dated = _filter_dated_records(records)
    feature_cols = ["arrived_on", *_COHORT_KEY, *_COMPARISON_FIELDS]
    duplicates = (
        dated.groupBy("_group", F.unhex(row_hash), *feature_cols)
        .count()
        .where("count > 1")
    )
    corrections = materialize(
        duplicates.selectExpr(*feature_cols, "1 - count AS weight")
    )
    return dated.selectExpr(*feature_cols, "1L AS weight").union(corrections)


def _build_trips(
    records: DataFrame, add_frequencies: FrequencyLookup | None = None
) -> DataFrame:
    """Deduplicate the dated entries and add value frequencies, computed from these entries by default."""
    trip_cols = [
        "entry_id",
        "arrived_on",
        "departed_on",
        *_COHORT_KEY,
        *_COMPARISON_FIELDS,
    ]
    trips = materialize(_filter_dated_records(records).select(*trip_cols).distinct())
    return (
        add_frequencies or _build_frequency_lookup(trips.withColumn("weight", F.lit(1)))
    )(trips)


def _build_frequency_lookup(trips: DataFrame) -> FrequencyLookup:
    """Build a lookup that adds each field value's share and the cohort's daily arrival rate (``strangers``).

    The rate estimate assumes that birth year and visa are independent of origin and residence.
    Counts are weighted by ``weight``.
    """
    # xxhash64 skips nulls, so pair each value with a null flag to keep the hash position-sensitive.
    hash_inputs = {
        name: ", ".join(f"{key}, {key} IS NULL" for key in keys)
        for name, keys in _FREQUENCY_KEYS.items()
    }
    stack_args = ", ".join(
        f"'{name}', xxhash64({values})" for name, values in hash_inputs.items()
    )
    stacked = trips.selectExpr(
        f"stack({len(hash_inputs)}, {stack_args}) AS (key, value)", "weight"
    )
    counts = materialize(
        stacked.groupBy("key", "value").agg(F.expr("sum(weight) AS count"))
    )
    sizes = dict(counts.groupBy("key").count().collect())
    n_trips, n_days = trips.selectExpr(
        "nvl(sum(weight), 0)", "count(DISTINCT arrived_on)"
    ).first()
    shares = {
        f"{field}_share": F.expr(f"n_{field} / n_of_{group_col}")
        for field, (_, group_col) in _COMPARISON_FIELDS.items()
    }

    def add_frequencies(df: DataFrame) -> DataFrame:
        for name, values in hash_inputs.items():
            lookup = counts.where(F.col("key") == name).selectExpr(
                "value AS _value", f"count AS {name}"
            )
            lookup = (
                F.broadcast(lookup)
                if sizes.get(name, 0) <= _BROADCAST_COUNTS
                else lookup
            )
            df = df.withColumn("_value", F.expr(f"xxhash64({values})")).join(
                lookup, "_value"
            )
        return df.withColumns(
            shares | {"strangers": F.expr(f"n_home / {n_trips} * n_cohort / {n_days}")}
        )

    return add_frequencies


def _summarise_cohorts(trips: DataFrame) -> DataFrame:
    """Return each cohort's ``n_trips`` and its ``first_position`` in the global trip order."""
    sizes = (
        trips.groupBy(*_COHORT_KEY)
        .agg(F.expr("sum(weight) AS n_trips"))
        .select(_cohort_key(), "n_trips")
    )
    indexed = with_position(materialize(sizes), ["cohort"])
    indexed = indexed.withColumn("span", F.expr(f"position DIV {_SPAN_TRIPS}"))
    totals = dict(sorted(indexed.groupBy("span").sum("n_trips").collect()))
    offset_rows = zip(totals, accumulate(totals.values(), initial=1))
    offsets = create_local_df(
        trips.sparkSession, offset_rows, "span BIGINT, start BIGINT"
    )
    first_position_sql = "start + sum(n_trips) OVER (PARTITION BY span ORDER BY position) - n_trips AS first_position"
    return materialize(
        indexed.join(offsets, "span").selectExpr(*sizes.columns, first_position_sql)
    )


def _match_small_cohorts(
    entries: DataFrame, columns: list[str], typical_gap_days: float, min_score: float
) -> DataFrame:
    """Match entries whose cohorts each fit in one task, returning ``columns`` plus the match results."""
    cohort_window = Window.partitionBy("cohort").orderBy("arrived_on", "entry_id")
    preceding = cohort_window.rowsBetween(Window.unboundedPreceding, -1)
    last_arrival, last_departure = (
        F.max(name).over(preceding) for name in ("arrived_on", "departed_on")
    )
    has_conflict = (F.col("arrived_on") == last_arrival) | (
        F.col("departed_on") <= last_departure
    )
    position = F.col("first_position") + F.dense_rank().over(cohort_window) - 1
    indexed = entries.withColumns(
        {
            "_position": position,
            "_doubt": F.when(has_conflict, _CONFLICT_ODDS).otherwise(1.0),
        }
    )
    repeat_rates = {field: rate for field, (rate, _) in _COMPARISON_FIELDS.items()}
    feature_exprs = [
        "first_position AS cohort",
        "_position AS position",
        "datediff(arrived_on, DATE '0001-01-01') AS day",
        "double(unix_date(departed_on)) AS departure",
        "strangers",
        "_doubt AS doubt",
        *repeat_rates,
        *(
            f"1 - {rate} + {rate} / {field}_share AS if_same_{field}"
            for field, rate in repeat_rates.items()
        ),
    ]
    max_gap = _max_gap_days(F.col("_doubt"), typical_gap_days, min_score).alias("reach")
    search_input = indexed.sortWithinPartitions(
        "cohort", "arrived_on", "entry_id"
    ).select(
        F.struct(*columns).alias("entry"),
        "entry_id",
        max_gap,
        *map(F.expr, feature_exprs),
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_cohort(batches):
            is_first_copy = np.diff(table["position"].to_numpy(), prepend=0) != 0
            trips = table.drop_columns("entry").filter(is_first_copy)
            trip_idx = np.cumsum(is_first_copy) - 1
            search = CohortSearch(trips, repeat_rates, typical_gap_days, min_score)
            parent, odds = search.links()
            contested = search.disputed(parent, odds)
            while (parent != parent[parent]).any():
                parent = parent[parent]
            results = {
                "entry": table["entry"],
                "entry_id": table["entry_id"],
                "person_id": trips["entry_id"].take(parent[trip_idx]),
                "best_score": pa.array(
                    score(search.best.odds[trip_idx]),
                    mask=search.best.partner[trip_idx] < 0,
                ),
                "score": pa.array(score(odds[trip_idx]), from_pandas=True),
                "contested": contested[trip_idx],
            }
            yield from pa.table(results).to_batches()

    register_pickle_by_value()
    matched = search_input.mapInArrow(
        match_partition, StructType([search_input.schema["entry"], *_MATCHES_SCHEMA])
    )
    return matched.select("entry.*", *_MATCHES_SCHEMA.names)


def _match_large_cohorts(
    trips: DataFrame, typical_gap_days: float, min_score: float
) -> DataFrame:
    """Return the match results per ``entry_id`` for cohorts that are split across tasks."""
    latest = _find_latest_in_blocks(trips, _earliest_day(typical_gap_days, min_score))
    best_pairs = materialize(
        _select_best_pairs(_score_pairs(latest, trips, typical_gap_days))
    )

    fallback_pairs = _score_pairs(
        _find_candidates_in_range(latest, trips, typical_gap_days),
        trips,
        typical_gap_days,
    )
    candidates = best_pairs.union(
        fallback_pairs.where("overlapping IS NOT TRUE").select(*best_pairs.columns)
    )
    candidates = materialize(
        candidates.where(F.expr(_SCORE_SQL) >= min_score).distinct()
    )
    links = _match_greedily(candidates)
    roots = find_roots(links.select("position", "previous").toDF("node", "head")).toDF(
        "position", "head"
    )

    matches = trips.select("position", "entry_id")
    for lookup in (
        best_pairs.selectExpr("position", f"{_SCORE_SQL} AS best_score"),
        links.selectExpr("position", f"{_SCORE_SQL} AS score"),
        roots.join(
            trips.selectExpr("position AS head", "entry_id AS first_entry"), "head"
        ),
        _find_contested_trips(candidates, links),
    ):
        matches = matches.join(lookup, "position", "left")
    return matches.selectExpr(
        "entry_id",
        "nvl(first_entry, entry_id) AS person_id",
        "best_score",
        "score",
        "disputed IS TRUE AS contested",
    )


def _assign_positions(trips: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Add each trip's global ``position`` and a ``clash`` flag for date conflicts earlier in its cohort."""
    trip_cols = [
        "entry_id",
        "departed_on",
        *_COMPARISON_FIELDS,
        "strangers",
        *(f"{field}_share" for field in _COMPARISON_FIELDS),
    ]
    projected = materialize(
        trips.select(_cohort_key(), F.expr("unix_date(arrived_on) AS day"), *trip_cols)
    )
    indexed = with_position(projected, ["cohort", "day", "entry_id"])
    cohort_starts = (
        indexed.groupBy("cohort")
        .agg(F.expr("min(position) AS first_here"))
        .join(cohorts, "cohort")
    )
    offsets = materialize(
        cohort_starts.selectExpr("cohort", "first_position - first_here AS shift")
    )
    indexed = indexed.join(F.broadcast(offsets), "cohort").withColumn(
        "position", F.expr("position + shift")
    )
    indexed = indexed.drop("shift").withColumn(
        "span", F.expr(f"position DIV {_SPAN_TRIPS}")
    )
    date_cols = {"last_day": "day", "last_departure": "departed_on"}
    has_conflict = F.expr("day = last_day OR departed_on <= last_departure AS clash")
    return materialize(
        _with_preceding_max(indexed, indexed, "cohort", date_cols).select(
            *indexed.columns, has_conflict
        )
    )


def _max_gap_days(factor: Column, typical_gap_days: float, min_score: float) -> Column:
    """Return the longest gap in days at which the odds, scaled by ``factor``, still meet ``min_score``."""
    min_log_odds = (
        math.log(min_score / max(1 - min_score, 1e-15)) if min_score > 0 else -math.inf
    )
    return typical_gap_days * (
        F.ln(factor / typical_gap_days / F.col("strangers")) - min_log_odds
    )


def _earliest_day(typical_gap_days: float, min_score: float) -> Column:
    """Return the cutoff day before which a trip with only the block's ``likeness`` misses ``min_score``."""
    max_gap = _max_gap_days(
        F.expr(f"likeness * if(clash, {_CONFLICT_ODDS}, 1)"),
        typical_gap_days,
        min_score,
    )
    return F.floor(F.greatest("first_day", F.col("day") - max_gap))


def _find_latest_in_blocks(trips: DataFrame, earliest_day: Column) -> DataFrame:
    """Pair each trip's ``position`` with that of the latest ``previous`` trip in each of its blocks.

    ``block`` and ``earliest`` are null if the previous trip arrived before the ``earliest`` day.
    """
    cohorts = trips.groupBy("cohort").agg(
        F.expr("min(span) < max(span) AS is_split"),
        F.expr("min(day) AS first_day"),
        *(
            F.expr(f"min(position) FILTER (WHERE {field} IS NULL) AS first_no_{field}")
            for field in _COMPARISON_FIELDS
        ),
    )
    enriched = trips.join(materialize(cohorts), "cohort")
    blocks, multi_span_blocks = (
        _explode_blocking_keys(df.repartition("span"))
        for df in (enriched, enriched.where("is_split"))
    )
    blocks = blocks.select(
        "span", "block", "position", "day", "is_member", earliest_day.alias("earliest")
    )
    values = {
        "previous": "if(is_member, position, NULL)",
        "last_day": "if(is_member, day, NULL)",
    }
    latest = _with_preceding_max(blocks, multi_span_blocks, "block", values).where(
        "previous IS NOT NULL"
    )
    in_range_exprs = (
        f"if(last_day >= earliest, {name}, NULL) AS {name}"
        for name in ("block", "earliest")
    )
    return materialize(
        latest.selectExpr(
            "span", "position", "day", "previous", *in_range_exprs
        ).distinct()
    )


def _explode_blocking_keys(trips: DataFrame) -> DataFrame:
    """Explode each trip into one row per ``block`` it probes, flagging whether it is also a member.

    ``likeness`` is a lower bound on the odds factor from the comparison fields of any trip in the block.
    Blocks that require a null field start at the cohort's first trip where that field is null.
    """
    blocks = trips.selectExpr(
        "*", "xxhash64(cohort) AS block", "true AS is_member", "1D AS likeness"
    )
    for field, (repeat_rate, _) in _COMPARISON_FIELDS.items():
        patterns = f"array('any', '=' || {field}, if(first_no_{field} <= position, 'unknown', NULL))"
        factor = (
            f"1 - {repeat_rate} + {repeat_rate} * int(asked <> 'any') / {field}_share"
        )
        updates = {
            "block": F.xxhash64("block", "asked"),
            "is_member": F.expr(
                f"is_member AND (asked <> 'unknown' OR {field} IS NULL)"
            ),
            "likeness": F.expr(
                f"likeness * if(asked = 'unknown' OR {field} IS NULL, 1, {factor})"
            ),
        }
        blocks = (
            blocks.withColumn("asked", F.explode(F.expr(patterns)))
            .dropna(subset="asked")
            .withColumns(updates)
        )
    return blocks


def _find_candidates_in_range(
    latest: DataFrame, trips: DataFrame, bucket_days: float
) -> DataFrame:
    """Pair each trip's ``position`` with every ``previous`` trip in its blocks since their earliest days."""
    members = trips.withColumn("block", F.xxhash64("cohort"))
    for field in _COMPARISON_FIELDS:
        pattern = F.expr(f"explode(array('any', nvl('=' || {field}, 'unknown')))")
        members = members.withColumn("asked", pattern).withColumn(
            "block", F.xxhash64("block", "asked")
        )
    first_bucket, last_bucket = (
        f"floor({day_col} / {max(bucket_days, 1)}D)" for day_col in ("earliest", "day")
    )
    members = members.selectExpr(
        "block", f"{last_bucket} AS bucket", "position AS previous", "day"
    )
    buckets = f"explode(sequence({first_bucket}, {last_bucket})) AS bucket"
    probes = latest.where("block IS NOT NULL").selectExpr(
        "block", buckets, "position", "earliest"
    )
    # Force a sort-merge join: Spark estimates exploded rows at their source size and would broadcast them.
    pairs = members.hint("merge").join(materialize(probes), ["block", "bucket"])
    return (
        pairs.where("previous < position AND day >= earliest")
        .select("position", "previous")
        .distinct()
    )


def _with_preceding_max(
    df: DataFrame, multi_span_df: DataFrame, key: str, values: dict[str, str]
) -> DataFrame:
    """Add the running maximum of each of ``values`` over rows with the same ``key`` and a lower position.

    Each span is windowed independently and carries one row per key forward to later spans. Carry-over is
    needed only for keys that cross spans, all of whose rows must be in ``multi_span_df``.
    """
    preceding = (Window.unboundedPreceding, -1)
    across_spans = Window.partitionBy(key).orderBy("span").rowsBetween(*preceding)
    within_span = (
        Window.partitionBy("span", key).orderBy("position").rowsBetween(*preceding)
    )
    max_exprs = {name: F.max(F.expr(value)) for name, value in values.items()}
    span_maxima = multi_span_df.groupBy("span", key).agg(
        *(expr.alias(name) for name, expr in max_exprs.items())
    )
    carry_cols = {f"handed_{name}": F.max(name).over(across_spans) for name in values}
    carry_over = materialize(
        span_maxima.withColumns(carry_cols)
        .drop(*values)
        .dropna("all", subset=list(carry_cols))
    )
    with_local_max = df.withColumns(
        {name: expr.over(within_span) for name, expr in max_exprs.items()}
    )
    merged_cols = {name: F.greatest(name, f"handed_{name}") for name in values}
    return (
        with_local_max.join(carry_over, ["span", key], "left")
        .withColumns(merged_cols)
        .drop(*carry_cols)
    )


def _score_pairs(
    pairs: DataFrame, trips: DataFrame, typical_gap_days: float
) -> DataFrame:
    """Compute match odds: the traveller's return rate after the gap over the rate of unrelated arrivals."""
    gap = "(later.day - earlier.day)"
    factors = [
        f"exp(-{gap} / {typical_gap_days}) / {typical_gap_days} / later.strangers",
        *(
            f"nvl(1 - {repeat_rate} + {repeat_rate} * int(later.{field} = earlier.{field}) / later.{field}_share, 1)"
            for field, (repeat_rate, _) in _COMPARISON_FIELDS.items()
        ),
        f"if(later.clash, {_CONFLICT_ODDS}, 1)",
    ]
    overlaps = f"{gap} = 0 OR later.departed_on <= earlier.departed_on AS overlapping"
    # Force a sort-merge join: materialized pairs compress so well that Spark would broadcast millions of them.
    trips = trips.hint("merge")
    earlier = trips.withColumnRenamed("position", "previous").alias("earlier")
    joined = pairs.select("position", "previous").join(earlier, "previous")
    # Blocking keys are hashes and may collide across cohorts.
    joined = joined.join(trips.alias("later"), "position").where(
        "later.cohort = earlier.cohort"
    )
    return joined.selectExpr(
        "position", "previous", f"{' * '.join(factors)} AS odds", overlaps
    )


def _pair_sort_key() -> Column:
    """Order pairs by odds, breaking ties by hash so that many tied pairs resolve in few iterations."""
    return F.struct(
        "odds", F.xxhash64("position", "previous").alias("lot"), "position", "previous"
    )


def _select_best_pairs(pairs: DataFrame, group_col: str = "position") -> DataFrame:
    best_pairs = pairs.groupBy(group_col).agg(F.max(_pair_sort_key()).alias("best"))
    return best_pairs.select("best.position", "best.previous", "best.odds")


def _match_greedily(candidates: DataFrame) -> DataFrame:
    """Select pairs by descending odds, allowing each trip at most one predecessor and one successor.

    Each iteration accepts all mutual best matches, until no candidates remain.
    """
    links = candidates.limit(0)
    while not candidates.isEmpty():
        mutual_best = _select_best_pairs(candidates).join(
            _select_best_pairs(candidates, "previous"), ["position", "previous"], "semi"
        )
        accepted = materialize(mutual_best)
        links = links.unionByName(accepted)
        candidates = materialize(
            candidates.join(accepted, "previous", "anti").join(
                accepted, "position", "anti"
            )
        )
    return materialize(links)


def _find_contested_trips(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Return the predecessors that several trips competed for, along with the competing trips.

    A trip competes for every candidate ranked at or above its final link, or for all if unmatched.
    """
    with_links = candidates.join(
        links.select("position", _pair_sort_key().alias("held")), "position", "left"
    )
    attempted = with_links.where(
        F.col("held").isNull() | (_pair_sort_key() >= F.col("held"))
    )
    contested_pairs = attempted.join(
        attempted.groupBy("previous").count().where("count > 1"), "previous", "semi"
    )
    contested_trips = contested_pairs.selectExpr(
        "explode(array(position, previous)) AS position", "true AS disputed"
    )
    return contested_trips.distinct()


def evaluate_matches(matches: DataFrame) -> DataFrame:
    """Compute pairwise precision and recall of ``person_id`` over the entries that have a file number.

    Pair counts are derived from group sizes, excluding exact duplicates. File numbers are sometimes
    reissued, so the precision is a lower bound.
    """
    grouping_sets = [["person_id"], ["insnum"], ["person_id", "insnum"]]
    labelled = (
        matches.where("insnum IS NOT NULL")
        .select("entry_id", "person_id", "insnum")
        .distinct()
    )
    sizes = labelled.groupingSets(grouping_sets, "person_id", "insnum").count()
    pair_count_sql = "coalesce(sum(count / 2 * (count - 1)) FILTER (WHERE {}), 0)"
    return sizes.selectExpr(
        pair_count_sql.format("insnum IS NULL") + " AS guessed_pairs",
        pair_count_sql.format("person_id IS NULL") + " AS true_pairs",
        pair_count_sql.format("insnum IS NOT NULL AND person_id IS NOT NULL")
        + " AS found_pairs",
    ).selectExpr(
        "*",
        "try_divide(found_pairs, guessed_pairs) AS precision",
        "try_divide(found_pairs, true_pairs) AS recall",
    )


def match_persons_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entry with the person inferred from its attributes and travel dates."""
    return resolve_persons(Inputs(spark, data_dir).entries)


def person_match_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the inferred persons against file numbers, which are not used as matching features."""
    return evaluate_matches(match_persons_without_ids(spark, data_dir))
