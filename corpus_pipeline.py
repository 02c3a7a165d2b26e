"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data folder. Its result is
written as Parquet to shared storage and read back, so losing an executor recomputes at most part
of one stage. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from cinelake.llm.decontamination import drop_contaminated
from cinelake.llm.near_duplicates import drop_near_duplicates
from cinelake.llm.packing import pack_documents, with_checksums
from cinelake.llm.quality_classifier import SubwordClassifier, drop_low_quality
from cinelake.llm.quality_rules import QualityRules
from cinelake.llm.tables import read_table
from cinelake.llm.tokenizing import Vocabulary
from cinelake.sources.scratch import save


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier fitted on ``labels``. Without labels, keep all rows.

    Each row is scored on its full text only, with null treated as empty. A score equal to the
    threshold passes.
    """
    return drop_low_quality(
        docs, SubwordClassifier.fit(docs, read_table(spark, data_dir, "labels"))
    )


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop null, short and repetitive texts, and those that fail their language's cutoffs.

    A ratio equal to the cutoff passes, and duplicate rows are kept or dropped together.
    """
    return QualityRules(docs, read_table(spark, data_dir, "labels")).kept_rows()


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Cluster texts at 80% five-word shingle similarity and keep each cluster's smallest id.

    Duplicate rows collapse to one. Rows with no words or a null id never count as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows whose text contains a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences and return each piece with its token ids and position.

    A null text is encoded as just the end token.
    """
    return with_checksums(pack_documents(docs, Vocabulary.load()))


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the data folder's ``documents`` table.

    Extra columns pass through the filters unchanged, regardless of their names. Every stage
    returns an empty result for empty input.
    """
    docs = read_table(spark, data_dir, "documents")
    stage_output = None
    for _, stage in STAGES:
        previous_output = stage_output
        stage_output = save(stage(spark, docs, data_dir))
        docs = stage_output.rows
        if previous_output:
            previous_output.release()
    return docs
