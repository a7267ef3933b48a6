"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
returns a DataFrame. All stages but the last preserve the input columns. Every stage handles nulls,
empty and very long texts, duplicate rows, extra columns and empty input.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER [--work FOLDER]
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwise import build_session
from reelwise.llm.cleaning import apply_preserving_columns, refresh_char_counts
from reelwise.llm.decontamination import find_contamination
from reelwise.llm.language import fit_language_model, identify_languages, is_recognised
from reelwise.llm.line_dedup import drop_template_lines
from reelwise.llm.packing import assemble_sequences, pack_documents
from reelwise.llm.queries import is_held_out, read_table, with_checksums
from reelwise.llm.simhash import drop_near_duplicates
from reelwise.llm.stages import run_stages
from reelwise.session import new_scratch_folder
from reelwise.sources import files
from reelwise.sources.sinks import saved


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter to documents confidently classified by a language ID model trained on ``lang``.

    Null texts and texts without letters are dropped, and the result is empty if no row is labelled.
    Unlabelled documents can still pass. Duplicate rows are kept or dropped together.
    """
    model = fit_language_model(docs.filter(~is_held_out()))
    return apply_preserving_columns(
        docs, lambda df: identify_languages(df, model).filter(is_recognised())
    )


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines whose template recurs across texts, and recompute ``n_chars``.

    All rows are preserved, including duplicates and rows whose text is null or becomes empty.
    """
    return refresh_char_counts(apply_preserving_columns(docs, drop_template_lines))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate group.

    Null and empty texts form one group. Exact duplicate rows and rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark).filter("NOT contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the segments with their IDs.

    A null or empty text yields only the separator token. Only the ID and text columns are used.
    """
    return with_checksums(pack_documents(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_recurring_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising intermediate results as Parquet."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in cleaning_stages:
        docs = saved(stage(spark, docs, sf_dir))
    return packing_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the assembled sequences and their boundaries as Parquet.

    Also writes ``_funnel.json`` with the document and byte counts after each cleaning stage.
    """
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--work", help="folder for the stages' results; a rerun goes on from them"
    )
    args = parser.parse_args(argv)

    spark = build_session("corpus pipeline")
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    *cleaning_stages, (_, packing_stage) = STAGES
    work_dir = args.work or new_scratch_folder(spark)
    docs, stage_metrics = run_stages(
        spark, cleaning_stages, args.input, work_dir, ["benchmark"]
    )
    assemble_sequences(packing_stage(spark, docs, args.input)).write.parquet(
        args.output
    )
    files.write_json(spark, f"{args.output}/_funnel.json", {"stages": stage_metrics})


if __name__ == "__main__":
    main()
