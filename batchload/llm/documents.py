"""Input handling for the text operators, which expect an integer ``doc_id`` and a ``text`` column.

All operators handle edge cases the same way. Rows with a null id are dropped, since results could
not reference them. Null text is treated as empty. A document is identified by its id and text, so
rows with the same id but different text stay distinct. Extra columns are ignored, whatever their
names.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from batchload.functions.columns import column
from batchload.llm.key_filter import KeyFilter
from batchload.llm.tasks import Columns, map_texts

DOCUMENT_KEY = ["doc_id", "version"]
DOCUMENT_KEY_DDL = "doc_id bigint, version int"


def texts(
    docs: DataFrame, identity_cols: Sequence[str] = (), **extra_cols: Column
) -> DataFrame:
    """Select ``DOCUMENT_KEY``, ``text`` and any ``extra_cols`` for each document.

    ``identity_cols`` are hashed along with the text to distinguish rows that share an id.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.hash(text, *map(column, identity_cols)).alias("version"),
        text.alias("text"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def join_document_rows(
    selected_df: DataFrame, docs: DataFrame, identity_cols: Sequence[str] = ()
) -> DataFrame:
    """Join ``selected_df`` to its source rows on ``DOCUMENT_KEY``, adding them as a ``row`` struct.

    Source rows are deduplicated to one per document. Texts are shuffled once.
    """
    source_df = texts(docs, identity_cols, row=F.struct("*")).drop("text")
    return selected_df.join(
        source_df.repartition(*DOCUMENT_KEY).dropDuplicates(DOCUMENT_KEY).hint("merge"),
        DOCUMENT_KEY,
    )


def map_joined(
    text_df: DataFrame,
    lookup_df: DataFrame,
    lookup_keys: DataFrame,
    map_func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Left-join ``text_df`` to ``lookup_df`` on ``DOCUMENT_KEY`` and apply ``map_texts``.

    ``lookup_keys`` holds the keys of ``lookup_df`` and should be cheap to read. To limit the
    shuffle, only documents that pass a Bloom filter on those keys are joined. The rest are mapped
    in their input partitions, with nulls for the joined columns.
    """
    key_hash = F.xxhash64(*DOCUMENT_KEY).alias("key")
    bloom_filter = KeyFilter.of(lookup_keys.select(key_hash).distinct())
    joined_fields = to_arrow_schema(lookup_df.drop(*DOCUMENT_KEY).schema)

    def select_candidates(batch: pa.RecordBatch) -> Columns:
        candidates = batch.filter(bloom_filter.may_hold(batch["key"].to_numpy()))
        return dict(zip(candidates.column_names, candidates.columns))

    def map_unmatched(batch: pa.RecordBatch) -> Columns:
        batch = batch.filter(~bloom_filter.may_hold(batch["key"].to_numpy()))
        for field in joined_fields:
            batch = batch.append_column(
                field.name, pa.nulls(batch.num_rows, field.type)
            )
        return map_func(batch)

    keyed_df = text_df.select("*", key_hash)
    joined_df = map_texts(keyed_df, select_candidates, text_df.schema.toDDL()).join(
        lookup_df.hint("merge"), DOCUMENT_KEY, "left"
    )
    return map_texts(keyed_df, map_unmatched, schema).union(
        map_texts(joined_df, map_func, schema)
    )
