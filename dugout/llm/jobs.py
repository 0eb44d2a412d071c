"""Jobs that run the operators on the stored tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.byte_cnn import ByteCnn
from dugout.llm.columns import null_to_empty
from dugout.llm.decontamination import flag_contaminated
from dugout.llm.html_text import main_text
from dugout.llm.line_dedup import dedup_lines
from dugout.llm.minhash import SimilarityConfig
from dugout.llm.near_dedup import find_near_duplicates
from dugout.llm.neighbours import VectorIndex
from dugout.llm.packing import pack_documents, tokenizer_file
from dugout.llm.page_labels import label_pages
from dugout.llm.quality import MIN_SCORE, quality_score, train_classifier
from dugout.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from dugout.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls, learn_templates
from dugout.llm.vectors import is_finite
from dugout.llm.warc import read_archives, resolve_revisits, write_archives
from dugout.llm.whitening import fit_whitening
from dugout.storage import materialize, resolve_output_dir

# Explicit rules that take precedence over learned templates.
URL_RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
]


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and summarize each page's record."""
    archive_dir = resolve_output_dir(spark, out_dir)
    write_archives(PAGES.read(spark, data_dir), archive_dir)
    records = read_archives(spark, archive_dir).select(
        "page_id",
        "record_type",
        "record_id",
        "refers_to_record",
        F.length("payload").cast("long").alias("bytes"),
        F.sha2("payload", 256).alias("digest"),
    )
    return resolve_revisits(records, "page_id", "bytes", "digest").select(
        "page_id",
        F.coalesce("original.bytes", "bytes").alias("payload_bytes"),
        F.coalesce("original.digest", "digest").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common lines dropped from each document and hash the remaining text."""
    return dedup_lines(DOCUMENTS.read(spark, data_dir).select("doc_id", "text")).select(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("doc.text"), 256).alias("kept_sha256"),
    )


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def quality_classifier(spark: SparkSession, data_dir: str) -> ByteCnn:
    """Train a classifier on the stored quality labels, excluding the holdout set."""
    labels = LABELS.read(spark, data_dir).filter(~is_held_out())
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    return train_classifier(DOCUMENTS.read(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = quality_score("text", quality_classifier(spark, data_dir))
    scored = DOCUMENTS.read(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at similarity 0.85, and whether it is kept."""
    return find_near_duplicates(
        DOCUMENTS.read(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text."""
    texts = PAGES.read(spark, data_dir).select(
        "page_id", "url", main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the matching item and its position."""
    return flag_contaminated(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document chunk in packed 2,048-token sequences."""
    return pack_documents(
        DOCUMENTS.read(spark, data_dir), tokenizer_file(), with_ids=False
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each URL by rule, falling back to path templates learned from page content."""
    pages = PAGES.read(spark, data_dir)
    return judge_urls(pages, learn_templates(label_pages(pages)), URL_RULES)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first four whitened coordinates of each finite embedding, one per row.

    Values are rounded down to multiples of 1/256, and vectors are deduplicated before fitting so
    that duplicates do not bias the components. ``deviation`` is the exact squared distance from the
    mean times ``n`` squared, where ``n`` is the number of vectors fitted; it is null on 64-bit
    overflow. Zero-variance directions are not components and produce no rows.
    """
    quantized_col = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite_embeddings = EMBEDDINGS.read(spark, data_dir).filter(is_finite("embedding"))
    quantized = finite_embeddings.select("vec_id", quantized_col.alias("steps"))
    distinct_vectors = materialize(quantized.select("steps").distinct())
    whitening = fit_whitening(distinct_vectors, "steps").leading(4)
    explained = F.lit(whitening.explained.tolist()).cast("array<double>")
    with_deviation = quantized.withColumn(
        "deviation", _scaled_deviation(distinct_vectors, "steps", whitening.count)
    )
    coordinates = F.posexplode(whitening.whiten("steps")).alias("place", "whitened")
    return with_deviation.select("*", coordinates).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitening.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(whitening.identity_error(distinct_vectors, "steps")).alias(
            "identity_error"
        ),
    )


def _scaled_deviation(vectors: DataFrame, vector_col: str, count: int) -> Column:
    """Return the sum of (count * value - total) squared, using per-dimension totals of ``vectors``."""
    per_dimension = (
        vectors.select(F.posexplode(vector_col)).groupBy("pos").agg(F.try_sum("col"))
    )
    totals = F.lit([total for _, total in sorted(per_dimension.collect())]).cast(
        "array<long>"
    )

    def squared_diff(value: Column, total: Column) -> Column:
        diff = F.try_subtract(F.try_multiply(F.zeroifnull(value), F.lit(count)), total)
        return F.try_multiply(diff, diff)

    squares = F.zip_with(vector_col, totals, squared_diff)
    return F.aggregate(squares, F.lit(0).cast("long"), lambda acc, x: F.try_add(acc, x))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all other embeddings for the ten nearest to each one whose id is divisible by 100."""
    embeddings = EMBEDDINGS.read(spark, data_dir)
    return VectorIndex.build(embeddings).search(embeddings.filter("vec_id % 100 = 0"))
