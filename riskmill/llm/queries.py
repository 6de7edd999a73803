"""Report queries that run the corpus operators on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from riskmill.llm import (
    corpus,
    decontamination,
    licenses,
    line_dedup,
    packing,
    personal_data,
    simhash,
    tokenization,
    vector_search,
)
from riskmill.llm.personal_data_kinds import PII_KINDS
from riskmill.llm.toxicity import ToxicityModel

SEQUENCE_TOKENS = 2048
TOKENIZER_FILENAME = "word_bpe_49k.json"
QUERY_ID_MODULUS = 50
TOXICITY_THRESHOLD = 0.7


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licence names and notices found in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe exact matches of licence
    names. ``labels`` also includes notices, and ``score`` is the highest span score.
    """
    docs = corpus.read(spark, data_dir, "documents")
    exact_match_start = F.when(F.col("exact"), F.col("first_word"))
    word_counts = corpus.texts(docs).select(
        "doc_id", licenses.word_count(F.col("text")).alias("n_words")
    )
    spans = licenses.find_licenses(docs).unionByName(
        word_counts, allowMissingColumns=True
    )
    return spans.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count(exact_match_start).alias("n_base"),
        F.min(exact_match_start).alias("first_word"),
        F.max(exact_match_start).alias("last_word"),
        _concat_distinct(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        _concat_distinct(F.col("label")).alias("labels"),
        F.coalesce(F.max("score"), F.lit(0.0)).alias("score"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as kind:start:end, without exposing the values.

    The counts and ``base_sha256`` cover ``is_certain`` spans; ``spans`` adds model-predicted ones.
    """
    docs = corpus.read(spark, data_dir, "documents")
    kind_index = F.array_position(
        F.lit([kind.pattern.kind for kind in PII_KINDS]), F.col("kind")
    )
    span = F.struct("start", kind_index, "end", "kind", "is_certain").alias("span")
    detections = personal_data.find_personal_data(docs).select("doc_id", span)
    spans_by_doc = _group_by_document(docs, detections).agg(
        F.sort_array(F.collect_set("span")).alias("all")
    )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(name: str) -> Column:
        return (
            F.size(F.filter("all", lambda s: s["kind"] == name))
            .cast("long")
            .alias(f"n_{name}")
        )

    return spans_by_doc.select(
        "doc_id",
        *(count_spans(kind.pattern.kind) for kind in PII_KINDS if kind.certain),
        F.sha2(format_spans(F.filter("all", lambda s: s["is_certain"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("all")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate line numbers and deduplicated text."""
    return line_dedup.build_line_report(corpus.read(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its cluster."""
    clusters = simhash.find_near_duplicates(corpus.read(spark, data_dir, "documents"))
    fingerprint = F.lower(
        F.lpad(F.hex("fingerprint"), simhash.FINGERPRINT_BITS // 4, "0")
    )
    return clusters.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding the holdout set."""
    return ToxicityModel.fit(
        docs, corpus.read(spark, data_dir, "labels").filter(~_is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, holding out a third of the labels."""
    docs = corpus.read(spark, data_dir, "documents")
    scored = train_toxicity_model(spark, docs, data_dir).score(corpus.texts(docs))
    max_scores = scored.groupBy("doc_id").agg(F.max("score").alias("score"))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return max_scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items leaked into each document and their maximum coverage."""
    docs = corpus.read(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, corpus.read(spark, data_dir, "benchmark"))
    return _group_by_document(docs, leaks).agg(
        (F.count("item_id") > 0).alias("contaminated"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("coverage"),
        F.count_if("is_reparameterised").alias("n_reparameterised"),
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's sequence and offset, replacing its token ids with a checksum."""
    tokenizer_path = tokenization.resolve_tokenizer_path(TOKENIZER_FILENAME)
    pieces = tokenization.tokenize_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, by_word=True
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(corpus.read(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all embeddings for each vec_id divisible by 50."""
    vectors = corpus.read(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return vector_search.find_nearest_neighbours(queries, vectors)


def _group_by_document(docs: DataFrame, findings: DataFrame) -> GroupedData:
    """Group findings by doc_id, adding null-padded rows so that every document has a group."""
    doc_ids = corpus.texts(docs).select("doc_id")
    return findings.unionByName(doc_ids, allowMissingColumns=True).groupBy("doc_id")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _concat_distinct(label: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(label)), ",")
