"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. Its output is
written as Parquet under the session's checkpoint directory and read back by the next stage, so
executor loss never recomputes an earlier stage. All stages except the last preserve their input
columns, regardless of name. No stage truncates long texts, and empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUT
"""

import argparse
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.decontamination import drop_contaminated
from dugout.llm.jobs import quality_classifier
from dugout.llm.line_dedup import dedup_lines
from dugout.llm.near_dedup import drop_near_duplicates
from dugout.llm.packing import pack_documents, tokenizer_file
from dugout.llm.quality import filter_by_quality
from dugout.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from dugout.session import build_session
from dugout.storage import (
    create_if_absent,
    glob_paths,
    resolve_output_dir,
    temporary_tables,
    write_table,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the stored labels.

    Null text is scored as empty. Scores equal to the threshold pass, and duplicate rows get the
    same result.
    """
    return filter_by_quality(docs, quality_classifier(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate common lines across documents and update ``n_chars`` for modified texts.

    Documents left without any words are dropped, but those already null or empty are kept. Each
    line is retained in the document with the largest id. Rows that share an id count as one
    document and are all kept.
    """
    doc = F.col("doc")
    deduped_df = dedup_lines(docs).filter(
        (F.col("n_dropped") == 0) | doc["text"].rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        text_length = F.length("doc.text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_dropped") > 0, text_length).otherwise(doc["n_chars"])
        doc = doc.withField("n_chars", n_chars)
    return deduped_df.select(doc.alias("doc")).select("doc.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, from each cluster of near-duplicates.

    The similarity threshold is inclusive. Rows with null text, no words or a null id are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least half of a stored benchmark item, or all of a short one.

    Null and empty texts are kept. Rows are evaluated independently, so duplicates get the same
    result.
    """
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2,048-token sequence.

    Null or empty text yields only the end token, long text is split into several chunks, and
    duplicate rows are packed separately. Use ``assemble_sequences`` to build the padded sequences.
    """
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the stored documents, dropping temporary tables after each stage.

    If ``out_dir`` is set, stage outputs persist after the application exits, and a later run
    resumes after the last completed stage. Raises ValueError if the input tables have changed in
    between. Each stage attempt writes to its own directory, so nothing is overwritten.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    base_dir = resolve_output_dir(spark, out_dir)
    resuming = True
    if out_dir:
        _validate_input_files(spark, sf_dir, out_dir)
    for name, stage in STAGES:
        success_markers = glob_paths(spark, f"{base_dir}/{name}/attempt-*/_SUCCESS")
        if resuming := resuming and bool(success_markers):
            docs = spark.read.parquet(max(success_markers).removesuffix("/_SUCCESS"))
            continue
        with temporary_tables(spark):
            path = f"{base_dir}/{name}/attempt-{time.time_ns()}"
            docs = write_table(stage(spark, docs, sf_dir), path)
    return docs


def _validate_input_files(spark: SparkSession, sf_dir: str, out_dir: str) -> None:
    """Raise ValueError if the input files have changed since the first run in ``out_dir``.

    The first run writes a marker with a fingerprint of the paths, sizes and modification times.
    """
    paths = [table.path(sf_dir) for table in (DOCUMENTS, LABELS, BENCHMARK)]
    files_df = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    file_hash = F.xxhash64("path", "length", "modificationTime")
    (fingerprint,) = files_df.agg(F.hex(F.bit_xor(file_hash))).first()
    if not (markers := glob_paths(spark, f"{out_dir}/_tables-*")):
        create_if_absent(spark, f"{out_dir}/_tables-{fingerprint}")
    elif not all(marker.endswith(f"-{fingerprint}") for marker in markers):
        raise ValueError(
            f"{out_dir} holds stages of other tables; choose a new folder."
        )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "out", help="where the stages' results go; a stopped run resumes there"
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    args = parser.parse_args(argv)
    packed_df = run(build_session(args.master), args.tables, args.out)
    n_documents, n_sequences, n_tokens = packed_df.selectExpr(
        "count_if(start = 0)", "count_if(offset = 0)", "zeroifnull(sum(length))"
    ).first()
    print(f"{n_documents} documents, {n_tokens} tokens, {n_sequences} sequences")


if __name__ == "__main__":
    main()
