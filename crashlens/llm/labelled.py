"""A bounded sample of labelled texts for fitting a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``text, label`` of at most ``max_rows`` labelled documents.

    The rows of ``labels`` with the smallest hashes of their ids are taken, so
    the sample is the same on every run.  Null ids and labels are left out.
    """
    chosen = (labels.select(labels[doc_id].alias("of"), labels[label].cast("int").alias("label"))
              .where("of is not null and label is not null")
              .orderBy(F.xxhash64("of"), "of", "label").limit(max_rows))
    texts = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"))
    return texts.join(F.broadcast(chosen), F.col("id") == F.col("of")).select("text", "label")
