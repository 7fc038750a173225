"""Turn a folder of raw documents into packed training sequences, stage by stage.

Each stage is ``(spark, docs, data_dir) -> DataFrame``.  Its result is written as Parquet
under the shared working folder and read again as the next stage's documents, so a lost
executor never sends the work back past the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.llm import jobs
from taxilens.session import work_folder

STAGES = [
    ("quality", jobs.quality_stage),
    ("near_copies", jobs.near_copies_stage),
    ("personal_data", jobs.personal_data_stage),
    ("packing", jobs.pack_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return what the last one gives."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = work_folder(spark, "corpus", name, unique=True)
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
