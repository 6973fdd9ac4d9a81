"""Finding column sets that identify a row, and rows by their key."""

from __future__ import annotations

from functools import reduce
from itertools import batched, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vertexload.functions.scalar import fingerprint

#: Rows that rule out most column sets before all rows are looked at.
SAMPLE_ROWS = 20_000
#: Columns that every key needs are looked for in one of so many values.
SHARE = 16
#: Keys that are pushed into a scan; more are joined.
PUSHED_KEYS = 100
#: Values that Spark pushes down as single comparisons.
_VALUES_IN_FILTER = 10


def _tested(table: DataFrame, sets: list[tuple[str, ...]], one_in: int = 1) -> dict[tuple[str, ...], tuple[bool, bool]]:
    """For each of ``sets``: whether different rows agree in it, and whether it
    has a NULL in some row; found in one pass. With ``one_in``, each set is judged
    by one in so many of its values, and by all the rows that have them."""
    bit = {c: 1 << i for i, c in enumerate(table.columns)}
    named = {sum(bit[c] for c in s): s for s in sets}
    nulls = reduce(Column.bitwiseOR, [F.when(F.col(c).isNull(), bit[c]).otherwise(0) for c in bit])
    rows = table.select(*[fingerprint([c]).alias(f"c{i}") for i, c in enumerate(bit)], nulls.alias("nulls"))
    rows = rows.select("*", F.xxhash64(*rows.columns).alias("row"), F.explode(F.lit(list(named))).alias("bits"))
    within = [F.when(F.col("bits").bitwiseAND(F.lit(1 << i)) != 0, F.col(f"c{i}.{half}")) for i in range(len(bit)) for half in "ab"]
    hashes = [F.xxhash64(F.lit(seed), *within).alias(name) for seed, name in enumerate("ab")]
    values = rows.select("bits", *hashes, (F.col("bits").bitwiseAND(F.col("nulls")) != 0).alias("has_null"), "row")
    if one_in > 1:
        values = values.filter(F.col("a") % one_in == 0)
    # Exact copies of a row have one hash, so they don't count as different rows.
    groups = values.groupBy("bits", "a", "b", "has_null").agg(F.min("row").alias("least"), F.max("row").alias("most"))
    found = groups.groupBy("bits").agg(F.bool_or(F.expr("least <> most")).alias("repeated"), F.bool_or("has_null").alias("has_null"))
    return dict.fromkeys(sets, (False, False)) | {named[r["bits"]]: (r["repeated"], r["has_null"]) for r in found.collect()}


def possible_keys(table: DataFrame, work: str | None = None) -> DataFrame:
    """The smallest column sets in which no two distinct rows agree:
    key_columns (names in table order, joined by commas), n_columns, has_null.

    Exact repeats count once, and NULL equals NULL. Two rows that agree are proof
    against a set and all sets within it. So a share of the values first shows
    columns that every key needs, as rows agree in all others, and some rows
    rule out most of the sets that are left. Only the smallest of the others
    are tested against all rows; if one fails, the next larger ones are. The
    number of sets doubles with each column: select the columns that may be part
    of a key. Values are compared by 128-bit fingerprints. Nothing is written;
    ``work``, once a folder for fingerprints, is accepted and not used.
    """
    columns = table.columns
    left = [s for size in range(1, len(columns) + 1) for s in combinations(columns, size)]

    def rule_out(tested: dict[tuple[str, ...], tuple[bool, bool]]) -> None:
        repeated = [set(s) for s, (is_repeated, _) in tested.items() if is_repeated]
        left[:] = [s for s in left if not any(set(s) <= r for r in repeated)]

    if len(columns) > 1:
        rule_out(_tested(table, list(combinations(columns, len(columns) - 1)), one_in=SHARE))
    rule_out(_tested(table.limit(SAMPLE_ROWS), left))
    keys: dict[tuple[str, ...], bool] = {}
    while left:
        smallest = [s for s in left if not any(set(other) < set(s) for other in left)]
        tested = _tested(table, smallest)
        rule_out(tested)
        keys |= {s: has_null for s, (is_repeated, has_null) in tested.items() if not is_repeated}
        left = [s for s in left if not any(set(k) <= set(s) for k in keys)]
    found = [(",".join(k), len(k), has_null) for k, has_null in keys.items()]
    return table.sparkSession.createDataFrame(found, "key_columns string, n_columns int, has_null boolean")


def rows_with_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``table`` whose key is in ``keys`` (column ``key``).

    A few keys become a filter that reaches the Parquet scan, which skips the
    row groups that can't hold any of them by their statistics and Bloom
    filters. More keys are joined.
    """
    few = [r[0] for r in keys.select(key).filter(F.col(key).isNotNull()).distinct().limit(PUSHED_KEYS + 1).collect()]
    if len(few) > PUSHED_KEYS:
        return table.join(keys.select(key), key, "left_semi")
    parts = [F.col(key).isin(*part) for part in batched(sorted(few), _VALUES_IN_FILTER)]
    return table.filter(_any_of(parts))


def _any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))
