"""Codebook lookups: normalised label -> code and roll-ups.

A codebook row is (label, match, code, roll-ups...). ``match`` is 'prefix' or 'exact'.
Prefix entries win over exact ones, and among prefixes the longest wins; the matched
*entry* supplies every roll-up, so one code may carry different roll-ups.

Both kinds are equality joins against the codebook table itself: exact entries on the whole
label, prefix entries on the label's first character, under which they are gathered with the
longest first. Spark broadcasts the codebook when its files are small enough, which leaves the
events where they are, and joins a larger one in its own way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def encode(
    df: DataFrame,
    label_col: str,
    codebook: DataFrame,
    columns: dict[str, str],
    when: Column | None = None,
) -> DataFrame:
    """Add columns from the codebook entry matching ``label_col``.

    ``columns`` maps output name -> codebook column. ``when`` restricts the lookup to
    some rows (others get NULL), e.g. the events of one track.
    """
    src = list(dict.fromkeys(columns.values()))
    entry = F.struct(*[F.col(c).cast("string").alias(c) for c in src])
    entries = codebook.where(F.length("label") > 0).select("label", F.lower(F.trim("match")).alias("match"), entry.alias("entry"))
    exact = entries.where("match = 'exact'").groupBy(F.col("label").alias("_cb_label")).agg(F.min("entry").alias("_cb_exact"))
    ranked = F.struct((-F.length("label")).alias("rank"), "label", "entry")
    prefixes = entries.where("match = 'prefix'").groupBy(F.substring("label", 1, 1).alias("_cb_first")).agg(
        F.sort_array(F.collect_list(ranked)).alias("_cb_prefixes")
    )
    joined = df.join(exact, df[label_col] == exact["_cb_label"], "left")
    joined = joined.join(prefixes, F.substring(label_col, 1, 1) == F.col("_cb_first"), "left")
    starting = F.filter("_cb_prefixes", lambda p: F.col(label_col).startswith(p["label"]))
    value = F.coalesce(F.get(starting, F.lit(0))["entry"], F.col("_cb_exact"))
    if when is not None:
        value = F.when(when, value)
    joined = joined.withColumn("_cb_hit", value).drop("_cb_label", "_cb_exact", "_cb_first", "_cb_prefixes")
    return joined.withColumns({out: F.col(f"_cb_hit.{c}") for out, c in columns.items()}).drop("_cb_hit")
