"""Update and upsert transformations that merge incoming rows into a table and return the result."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from batchload.errors import SchemaError
from batchload.functions.columns import quoted
from batchload.operators.conform import conform_to_columns
from batchload.operators.joins import join_on
from batchload.schema import normalise_column_names

SOURCE_ROWS = "_source_rows"

# SQL templates that merge stored and incoming partial aggregates, ignoring nulls as aggregates do.
_ACCUMULATORS = {
    "sum": "coalesce({old} + {new}, {old}, {new})",
    "min": "least({old}, {new})",
    "max": "greatest({old}, {new})",
}


@dataclass(frozen=True)
class MergeRule:
    """Options for matching and merging incoming rows with stored rows.

    Attributes:
        key: The merge key columns.
        order_by: Ordering columns for deduplication. The highest incoming row per key is kept.
        keep: Columns that an update leaves unchanged, such as the creation timestamp.
        keep_newer: Ignore an incoming row that is lower in ``order_by`` than the stored row, which
            makes the result independent of the order in which loads arrive.
        null_keys_match: Use null-safe key equality, as required for rollup groups. Otherwise a
            key containing a null matches nothing, as in SQL.
        accumulate: Columns that an update combines with the stored value instead of replacing it,
            each by ``sum``, ``min`` or ``max``.
    """

    key: str | Sequence[str]
    order_by: str | Sequence[str] = ()
    keep: str | Sequence[str] = ()
    keep_newer: bool = False
    null_keys_match: bool = False
    accumulate: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name in ("key", "order_by", "keep"):
            object.__setattr__(self, name, normalise_column_names(getattr(self, name)))
        if not self.key:
            raise SchemaError("an update or upsert needs a key")
        if self.keep_newer and not self.order_by:
            raise SchemaError("keep_newer needs order_by to tell which row is newer")
        if unknown := set(self.accumulate.values()) - set(_ACCUMULATORS):
            raise ValueError(f"cannot accumulate by {', '.join(sorted(unknown))}")

    def can_match(self) -> Column:
        """Return a predicate that is true if the key has no nulls or matching is null-safe."""
        if self.null_keys_match:
            return F.lit(True)
        return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in self.key))

    def join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        return join_on(left, right, self.key, how, nulls_match=self.null_keys_match)


def get_latest_per_key(
    df: DataFrame, key: str | Sequence[str], order_by: str | Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Null is a valid key value and sorts lowest."""
    rule = MergeRule(key, order_by, null_keys_match=True)
    return deduplicate_for_merge(df, rule).drop(SOURCE_ROWS)


def deduplicate_for_merge(df: DataFrame, rule: MergeRule) -> DataFrame:
    """Deduplicate rows by merge key, passing through those whose key cannot match.

    The added ``SOURCE_ROWS`` column counts the input rows behind each output row. Deduplication
    uses an aggregate, so a hot key is reduced to one row per task before the shuffle.
    """
    key_columns = [quoted(name) for name in rule.key]
    value_columns = [quoted(name) for name in df.columns if name not in rule.key]
    sort_key = F.struct(*map(quoted, rule.order_by)) if rule.order_by else F.lit(0)
    deduplicated_df = (
        df.filter(rule.can_match())
        .groupBy(*key_columns)
        .agg(
            F.max_by(F.struct(*value_columns), sort_key).alias("_winner"),
            F.count("*").alias(SOURCE_ROWS),
        )
        .selectExpr(*key_columns, "_winner.*", SOURCE_ROWS)
    )
    null_key_df = df.filter(~rule.can_match()).withColumn(SOURCE_ROWS, F.lit(1))
    return null_key_df.unionByName(deduplicated_df)


def update(stored: DataFrame, incoming: DataFrame, rule: MergeRule) -> DataFrame:
    """Return ``stored`` with matched rows updated to the incoming values, including nulls.

    ``incoming`` must have at most one row per key; see ``deduplicate_for_merge``. Columns missing
    from it keep their stored values. A left join lets Spark broadcast a small input or else split
    skewed partitions on the stored side; a full outer join would allow neither.
    """
    updates_df = incoming.filter(rule.can_match()).withColumn("_matched", F.lit(True))
    update_condition = "r._matched"
    if rule.keep_newer:
        old, new = (
            ", ".join(f"{side}.{quoted(name)}" for name in rule.order_by)
            for side in "lr"
        )
        update_condition += f" AND struct({new}) >= struct({old})"

    def build_update_expr(stored_column: StructField) -> str:
        name = stored_column.name
        identifier = quoted(stored_column.name)
        old, new = f"l.{identifier}", f"r.{identifier}"
        if name not in incoming.columns or name in rule.key or name in rule.keep:
            return old
        if name in rule.accumulate:
            combined = _ACCUMULATORS[rule.accumulate[name]].format(old=old, new=new)
            new = f"CAST({combined} AS {stored_column.dataType.simpleString()})"
        return f"IF({update_condition}, {new}, {old}) AS {identifier}"

    return rule.join(stored, updates_df, "left").selectExpr(
        *map(build_update_expr, stored.schema)
    )


def find_matched_rows(
    stored: DataFrame, incoming: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the stored rows whose key matches an incoming row.

    A range filter on each integer key column is pushed down to the scan to enable file skipping.
    """
    for name in rule.key:
        if isinstance(incoming.schema[name].dataType, IntegralType):
            key = F.col(quoted(name))
            in_range = key.between(*incoming.agg(F.min(key), F.max(key)).first())
            stored = stored.filter(
                in_range | key.isNull() if rule.null_keys_match else in_range
            )
    return rule.join(stored, incoming, "left_semi")


def find_unmatched_rows(
    incoming: DataFrame, stored: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return incoming rows with no match in ``stored``. Keys that cannot match bypass the join."""
    stored_keys_df = (
        stored.filter(rule.can_match()).select(*map(quoted, rule.key)).distinct()
    )
    unmatched_df = rule.join(
        incoming.filter(rule.can_match()), stored_keys_df, "left_anti"
    )
    return unmatched_df.unionByName(incoming.filter(~rule.can_match()))


def upsert(stored: DataFrame, incoming: DataFrame, rule: MergeRule) -> DataFrame:
    """Update matched rows and insert unmatched ones. Missing columns are null in inserted rows."""
    inserts_df = conform_to_columns(
        find_unmatched_rows(incoming, stored, rule), stored.schema
    )
    return update(stored, incoming, rule).unionByName(inserts_df)
