"""Run cleaning stages as a resumable pipeline and record the corpus size after each stage.

Each stage attempt writes to its own directory, then publishes a manifest pointing to it. Manifests
are keyed by stage name and input version, so changing the input files or rerunning a stage
invalidates all downstream stages. Nothing is overwritten or deleted.
"""

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources import files
from reelwise.sources.inputs import default_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    source_dir: str,
    output_dir: str,
    other_tables: Sequence[str] = (),
) -> tuple[DataFrame, list[dict]]:
    """Run the stages on ``documents`` from ``source_dir``, writing each result to ``output_dir``.

    Returns the final result and the ``documents`` and ``text_bytes`` left after each ``stage``.
    ``other_tables`` lists additional tables that stages read from ``source_dir``. Stages are
    identified only by name, so use a new output directory after changing a stage's logic.
    """
    paths = [default_path(source_dir, table) for table in ("documents", *other_tables)]
    input_version = " ".join(files.fingerprint(spark, path) for path in paths)
    docs = spark.read.parquet(paths[0])
    stage_stats = []
    for name, stage in stages:
        manifest_path = f"{output_dir}/{name}-{hashlib.sha256(input_version.encode()).hexdigest()[:16]}.json"
        if not (manifest := files.read_json(spark, manifest_path)):
            table = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, source_dir).write.parquet(f"{output_dir}/{table}")
            manifest = {
                "table": table,
                "left": _compute_corpus_size(
                    spark.read.parquet(f"{output_dir}/{table}")
                ),
            }
            files.publish_json(spark, manifest_path, manifest)
        input_version = manifest["table"]
        docs = spark.read.parquet(f"{output_dir}/{input_version}")
        stage_stats.append({"stage": name, **manifest["left"]})
    return docs, stage_stats


def _compute_corpus_size(docs: DataFrame) -> dict:
    agg_exprs = (
        "count(*) AS documents",
        "coalesce(sum(octet_length(text)), 0) AS text_bytes",
    )
    return docs.selectExpr(*agg_exprs).first().asDict()
