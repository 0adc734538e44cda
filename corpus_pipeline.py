"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's persisted output and the input table
directory. All but the last return only the columns of ``documents`` and drop any others. Every
stage processes the full text and preserves nulls in other columns. Empty input yields empty output.
"""

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.llm import bpe, decontamination, personal_data, quality, simhash
from evenhand.llm.queries import held_out, load_tokenizer, read_table, token_digests
from evenhand.runtime import build_session, spread
from evenhand.sources.outputs import Outputs

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the compression classifier scores below 0.3.

    Null text is scored as an empty string, a score of exactly 0.3 is kept, and duplicate rows get
    the same score. With too few labelled documents, every score is the fraction of good labels.
    """
    model = quality.fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out())
    )
    return (
        quality.score_quality(docs, model, threshold=0.3)
        .filter("predicted = 1")
        .select(COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate clusters of documents linked by a SimHash Hamming distance of at most four.

    Null and blank texts form one cluster. Each cluster keeps the row with the smallest doc_id
    (nulls last), and exact duplicates collapse to a single row.
    """
    return simhash.drop_near_duplicates(
        docs.select(COLUMNS), shingle_words=4, max_distance=4
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that share ten consecutive words with a benchmark item.

    Shorter items must match in full. Null and empty texts are kept, and null or empty items match
    nothing. Each row is checked independently, even if its doc_id is null or duplicated.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs.select(COLUMNS), benchmark, window=10)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars`` for redacted texts.

    Overlapping spans are merged into one mask. No rows are dropped: null, empty and PII-free texts
    are unchanged, and duplicate rows are preserved.
    """
    with_spans = personal_data.find_personal_data(
        docs, personal_data.fit_span_classifier(docs)
    )
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return (
        personal_data.redact(with_spans).withColumn("n_chars", n_chars).select(COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text.

    Null or empty text has no tokens and decodes to an empty string. Duplicate rows are preserved.
    """
    tokenized = bpe.encode_and_decode(docs, load_tokenizer())
    return tokenized.select("doc_id", *token_digests(), "lang", "source", "token_ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet under the stage's name.

    ``output_dir`` holds a single run and defaults to a new subdirectory of the shared output
    directory. ``resume`` skips the completed stages of an interrupted run; the input tables must
    not have changed.
    """
    outputs = Outputs(spark, output_dir)
    if outputs.folder.names() and not resume:
        raise FileExistsError(
            f"{output_dir} is not empty: resume its run, or take a new folder"
        )
    docs = spread(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        if outputs.has(name):
            docs = outputs.read(name)
        else:
            docs = outputs.write(name, stage(spark, docs, sf_dir))
    return docs


def count_docs_by_stage(
    spark: SparkSession, sf_dir: str, output_dir: str, by: str = "lang"
) -> DataFrame:
    """Count the documents left after each stage of a completed run, by ``lang`` or ``source``.

    This shows whether a filter disproportionately affects one part of the corpus.
    """
    outputs = Outputs(spark, output_dir)
    tables = {"documents": read_table(spark, sf_dir, "documents")}
    tables |= {f"after_{name}": outputs.read(name) for name, _ in STAGES}
    tagged_dfs = (
        table.select(by, F.lit(name).alias("stage")) for name, table in tables.items()
    )
    counts = (F.count_if(F.col("stage") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, tagged_dfs).groupBy(by).agg(*counts)


def main() -> None:
    """Run the pipeline from the command line or ``spark-submit`` and print per-stage counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    parser.add_argument(
        "--resume", action="store_true", help="keep the stages that are finished"
    )
    arguments = parser.parse_args()
    spark = build_session("corpus-pipeline")
    run(spark, arguments.tables, arguments.output, arguments.resume)
    count_docs_by_stage(spark, arguments.tables, arguments.output).orderBy(
        F.desc("documents")
    ).show()


if __name__ == "__main__":
    main()
