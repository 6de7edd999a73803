"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory that also contains
the ``labels`` and ``benchmark`` tables. Every stage except the last returns the retained rows with
the input schema. All stages accept an empty table. Null text is treated as empty, and empty or
duplicate documents are deduplicated to one row. Rows with a null doc_id are not packed.
"""

from pyspark.sql import DataFrame, SparkSession

from riskmill.llm import corpus, decontamination, line_dedup, queries, simhash, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model on the labelled documents and drop documents it flags as toxic."""
    model = queries.train_toxicity_model(spark, docs, sf_dir)
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with no lines left."""
    return line_dedup.remove_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or re-parameterised."""
    return decontamination.drop_contaminated(
        docs, corpus.read(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materialising each stage's output as Parquet."""
    docs = corpus.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = corpus.stored(stage(spark, docs, sf_dir))
    return docs
