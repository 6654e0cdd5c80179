"""From raw documents to packed training sequences.

Toxic documents go first, then those of low quality, exact copies and near-copies; what
stays is packed into sequences. Every stage works on all that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querylens.llm import exact_copies, packing, quality_rules, similar_texts, toxicity
from querylens.llm.tables import read_table, stored

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("quality rules", quality_rules.drop_low_quality),
    ("exact copies", exact_copies.drop_exact_copies),
    ("similar texts", similar_texts.drop_similar),
    ("packing", packing.pack_stage),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply STAGES to the table ``documents`` in ``root``; each stage's result is stored for the next."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
