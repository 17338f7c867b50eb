"""Mix sources to target weights by Poisson resampling, using only Spark built-in functions."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.corpus import make_temp_column_names
from landfall.runtime import materialize

# The number of random bits that fit in a double's significand.
_UNIFORM_BITS = 53


def temperature_weights(exponent: float) -> Column:
    """Weight each source by its size raised to ``exponent``: 1 keeps the mix, 0 weights all sources equally."""
    return F.pow("size", F.lit(float(exponent)))


def fixed_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up weights by source name, with None as the key for the null source. They need not sum to 1."""
    if not all(0 <= weight < math.inf for weight in (*weights.values(), default)):
        raise ValueError("Weights must be finite and not negative")
    by_name = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    lookup = F.map_from_arrays(
        F.lit(list(by_name)), F.lit(list(by_name.values()))
    ).cast("map<string, double>")
    null_source_weight = F.when(F.isnull("source"), weights.get(None))
    return F.coalesce(
        F.try_element_at(lookup, F.col("source")),
        null_source_weight,
        F.lit(float(default)),
    )


def compute_sampling_rates(
    docs: DataFrame, weight: Column, epochs: float = 1.0, size: Column | None = None
) -> DataFrame:
    """Return each ``source`` with its ``size``, ``target_share`` of the mix and required sampling ``rate``.

    ``weight`` is an expression over ``source`` and ``size``, such as `temperature_weights` or `fixed_weights`.
    The target mix is ``epochs`` times as large as the corpus, both measured by ``size`` (characters by default).
    The null source is treated like any other. A source of size zero cannot be sampled, so its share is zero.
    """
    if not 0 <= epochs < math.inf:
        raise ValueError("epochs must be finite and not negative")
    doc_size = F.nvl(F.length("text") if size is None else size, F.lit(0))
    sizes = docs.groupBy("source").agg(F.sum(doc_size).alias("size"))
    sources = materialize(sizes.withColumn("weight", F.when(F.col("size") > 0, weight)))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.nvl(F.try_divide("weight", F.lit(total_weight or 0)), F.lit(0.0))
    rate = F.nvl(
        F.try_divide(share * float(epochs * (total_size or 0)), "size"), F.lit(0.0)
    )
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times, and globally shuffle the copies.

    The mean is its source's rate from `compute_sampling_rates`, so each source meets its weight in expectation.
    Counts and order come from hashes of the seed, id and text, so they are deterministic across runs,
    retries and partitionings, and duplicate rows get the same count. Null ids, sources and texts are
    treated like any other value. Empty input produces empty output.

    All columns are kept. ``copy`` numbers a document's copies from 0 and ``shuffle_key`` is the sort key
    of the result; existing columns with those names are replaced.
    """
    source_col, rate_col, hash_col, partition_col = make_temp_column_names(
        docs, "source", "rate", "draw", "task"
    )
    rates = (
        compute_sampling_rates(docs, weight, epochs, size)
        .select("source", "rate")
        .toDF(source_col, rate_col)
    )
    with_rates = docs.join(rates, F.col("source").eqNullSafe(F.col(source_col)))
    hashed = with_rates.withColumn(hash_col, F.xxhash64(F.lit(seed), "doc_id", "text"))

    uniform = F.shiftrightunsigned(hash_col, 64 - _UNIFORM_BITS) / float(
        2**_UNIFORM_BITS
    )
    n_copies = poisson_quantile(uniform, F.col(rate_col))
    copy_indices = F.transform(
        F.array_repeat(F.lit(0), n_copies), lambda _, index: index
    )
    copies = hashed.withColumn("copy", F.explode(copy_indices))
    # Use the partition id as the last sort key so heavily duplicated rows can span several range partitions.
    keyed = copies.withColumns(
        {
            "shuffle_key": F.xxhash64(hash_col, "copy"),
            partition_col: F.spark_partition_id(),
        }
    )
    return (
        keyed.drop(source_col, rate_col, hash_col)
        .orderBy("shuffle_key", partition_col)
        .drop(partition_col)
    )


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """Return the smallest k at which the Poisson CDF exceeds ``uniform``.

    The PMF is computed in log space to avoid underflow for large means. The summation stops where the
    remaining tail probability is below double-precision machine epsilon.
    """

    def make_state(log_pmf: Column, cdf: Column, count: Column) -> Column:
        return F.struct(
            log_pmf.alias("log_mass"), cdf.alias("below"), count.alias("count")
        )

    def update_state(acc: Column, k: Column) -> Column:
        cdf = acc["below"] + F.exp(acc["log_mass"])
        increment = F.when(cdf <= uniform, 1).otherwise(0)
        return make_state(
            acc["log_mass"] + F.ln(mean / (k + 1)), cdf, acc["count"] + increment
        )

    outcomes = F.sequence(F.lit(0), F.ceil(mean + 10 * F.sqrt(mean) + 10))
    initial_state = make_state(-mean.cast("double"), F.lit(0.0), F.lit(0))
    return F.aggregate(outcomes, initial_state, update_state, lambda acc: acc["count"])
