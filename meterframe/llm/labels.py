"""A bounded sample of labelled documents for fitting a model on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterframe.llm.tables import id_and_text


def remainder(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, train: Column, most: int) -> pa.Table:
    """At most ``most`` labelled documents for which ``train`` holds, as columns text and label.

    The choice depends on hashed ids alone, so it is the same in every run. Labels other than 0 and
    1 and ids without a document are left out.
    """
    usable = labels.where(train & F.col(label).isin(0, 1)).select(F.col("doc_id").cast("long"), F.col(label).alias("label"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    # The sample has at most `most` rows, so it can be sent to every task.
    joined = id_and_text(docs).join(F.broadcast(chosen), "doc_id")
    return joined.select("doc_id", "text", "label").toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
