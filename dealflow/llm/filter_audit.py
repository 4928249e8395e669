"""What each of several document filters removes, in every order in which they could run.

Every document gets a mask with one bit per filter that it fails.  How many documents a filter removes,
alone or after others, follows from the number of documents per mask, so documents are counted once and
all orders are worked out from the counts.  One filter removes repeated texts.  A counting Bloom filter
clears most texts that occur once; only the others are shuffled to find the smallest id of each text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.skew import attach
from dealflow.session import work_folder

WHITE_SPACE = r"[\x20\x09-\x0D]+"
CELLS_PER_TEXT = 8
#: The sketch takes a bit for each cell, so 64 MB at most.  Texts beyond what it can tell apart are compared exactly.
MOST_CELLS = 1 << 29
_BITMAP_CELLS = 1 << 15


def text_conditions(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: too few words, repeated words, many capitals, markup characters."""
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    n_words, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": n_words < 200,
        "B": 100 * distinct < 50 * n_words,
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def possible_repeats(rows: DataFrame, key: str, most_cells: int = MOST_CELLS) -> DataFrame:
    """``rows`` without most of those whose ``key`` occurs once; no row whose key occurs again is left out.

    Each key counts in two cells.  Cells are counted within every task first, then added up; a key is
    possibly repeated if both of its cells were counted twice or more.
    """
    spark = rows.sparkSession
    cells = min(most_cells, _BITMAP_CELLS << max(0, math.ceil(math.log2(max(1, rows.count()) * CELLS_PER_TEXT / _BITMAP_CELLS))))
    first, second = (F.pmod(F.xxhash64(key, F.lit(i)), F.lit(cells)) + 1 for i in (1, 2))
    counted = rows.select(F.explode(F.array_distinct(F.array(first, second))).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    full = counted.where("n > 1").groupBy(F.bitmap_bucket_number("cell").alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    sketch = np.zeros(max(cells, _BITMAP_CELLS) // 8, np.uint8)
    for at, bits in full.toLocalIterator():
        sketch[(at - 1) * _BITMAP_CELLS // 8 : at * _BITMAP_CELLS // 8] = np.frombuffer(bits, np.uint8)
    shared = spark.sparkContext.broadcast(sketch)

    @F.pandas_udf("boolean")
    def counted_twice(a: pd.Series, b: pd.Series) -> pd.Series:
        found = [shared.value[(c.to_numpy() - 1) >> 3] >> ((c.to_numpy() - 1) & 7).astype(np.uint8) & 1 for c in (a, b)]
        return pd.Series((found[0] & found[1]).astype(bool))

    return rows.where(counted_twice(first, second))


def order_effects(spark: SparkSession, names: str) -> DataFrame:
    """For every order of the filters, step in it and mask of failed filters: what that step does to such documents."""
    rows = []
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << names.index(name)
            for mask in range(1 << len(names)):
                fails, gone = bool(mask & bit), bool(mask & before)
                # In how many of all orders this filter comes first among those that the document fails.
                share = math.factorial(len(names)) // mask.bit_count() if fails else 0
                rows.append(("".join(order), step, mask, int(not mask & (before | bit)), int(fails and not gone), int(fails and gone), int(mask == bit), share))
            before |= bit
    return spark.createDataFrame(pd.DataFrame(rows, columns=["filter_order", "step", "mask", "kept", "removed", "redundant", "unique_fails", "share"]))


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    conditions: Mapping[str, Column],
    repeats: str = "E",
    part_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    most_cells: int = MOST_CELLS,
) -> DataFrame:
    """One row per part, order of the filters and step: how many documents that step keeps and removes.

    ``conditions`` gives, by one-letter name, when a document fails; a null condition is no failure.
    ``repeats`` names one more filter, which fails every text (null: empty) that a smaller id has, too.
    A null part is the empty string.  Rows that share an id are documents of their own and no repeats of
    each other; a null id is neither smaller nor larger than others.  ``labels`` marks ids with ``quality``
    and ``toxic``; of several marks the larger counts.  Other columns are ignored; without documents there are no rows.

    ``kept``, ``removed``, ``redundant`` (fails, but was removed earlier), ``unique_fails`` (fails this filter
    only), ``good_lost``, ``toxic_lost`` (removed ones with that mark) and ``shapley`` (what the filter removes
    in all orders together) count documents of the part.
    """
    spark = docs.sparkSession
    names = "".join(conditions) + repeats
    bits = [F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(conditions.values())]
    folder = work_folder(spark, "filter-audit")
    text = F.coalesce(F.col(text_col), F.lit(""))
    part = F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")
    docs.select(F.col(id_col).alias("id"), part, sum(bits, F.lit(0)).alias("failed"), F.sha2(text, 256).alias("digest")).write.parquet(folder)
    rows = spark.read.parquet(folder)

    firsts = possible_repeats(rows, "digest", most_cells).groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    repeated = F.when(F.col("id") > F.col("first"), F.lit(1 << len(conditions))).otherwise(F.lit(0))
    flagged = attach(rows, firsts.select("digest", "first"), "digest").select("id", "part", (F.col("failed") + repeated).alias("mask"))

    marks = labels.where("quality = 1 or toxic = 1").groupBy(F.col(id_col).alias("id"))
    marked = marks.agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    counts = flagged.join(marked, "id", "left").groupBy("part", "mask").agg(F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])

    # The table of effects has as many rows for any corpus.
    effects = counts.join(F.broadcast(order_effects(spark, names)), "mask")
    lost = {"good_lost": ("removed", "good"), "toxic_lost": ("removed", "toxic"), "shapley": ("share", "n")}
    sums = {c: (c, "n") for c in ("kept", "removed", "redundant", "unique_fails")} | lost
    measures = [F.sum(F.col(a) * F.col(b)).cast("long").alias(name) for name, (a, b) in sums.items()]
    return effects.groupBy("part", "filter_order", F.col("step").cast("int").alias("step")).agg(*measures)
