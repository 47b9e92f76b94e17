"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. All
stages but the last preserve the input schema. The first stage filters out null and empty texts,
the second removes duplicate rows, and all five accept an empty input.

``run`` returns the sequences. ``publish``, which the CLI calls, writes them to a directory and
can resume after an interruption.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from gamereach.llm.exact_dedup import drop_exact_duplicates
from gamereach.llm.mixing import Mix
from gamereach.llm.near_dedup import drop_near_duplicates
from gamereach.llm.packing import assemble_sequences, pack_documents
from gamereach.llm.quality import QualityModel, drop_low_quality
from gamereach.llm.queries import END_OF_DOCUMENT, MIX_CONFIG, PACKING_TOKENIZER
from gamereach.llm.tokenizing import tokenizer_file
from gamereach.runtime import build_session, repartition_small_input, materialize
from gamereach.sources.files import read_json, write_json
from gamereach.sources.tables import read_table
from gamereach.sources.versions import VersionedFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the weak-label classifier on the documents, and drop those that it rejects."""
    docs = repartition_small_input(docs)
    return drop_low_quality(docs, QualityModel.fit(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target proportion, preserving document ids."""
    return Mix.solve(docs, MIX_CONFIG).documents(interleaved=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokenized documents into padded sequences, with their ids and document boundaries."""
    segments_df = pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return assemble_sequences(segments_df, pad_id=END_OF_DOCUMENT)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def publish(spark: SparkSession, sf_dir: str, output: str) -> str:
    """Write each stage's result under ``output``, and return the path of the training sequences.

    Stages already published from the same input are skipped, so an interrupted job resumes after
    its last completed stage. Inputs are identified by path only: if the documents are modified in
    place, use a new output directory.
    """
    path = f"{sf_dir}/documents.parquet"
    for name, stage in [*STAGES[:-1], ("sequences", pack_sequences)]:
        folder = VersionedFolder(spark, f"{output}/{name}")
        version = folder.latest()
        if version is None or read_json(spark, f"{version.path}/input.json") != path:
            with folder.publish() as version:
                version.write("rows", stage(spark, spark.read.parquet(path), sf_dir))
                write_json(spark, f"{version.path}/input.json", path)
        path = f"{version.path}/rows"
    return path


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="folder for the stages' results and the sequences"
    )
    args = parser.parse_args()
    print(publish(build_session("corpus pipeline"), args.tables, args.output))


if __name__ == "__main__":
    main()
