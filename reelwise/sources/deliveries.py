"""Detect which files in an incoming batch have not yet been merged into the stored state.

Files are identified by a digest of their rows, independent of name, folder, timestamp and row
order. Rows are never deduplicated, since duplicates count towards the result; for the same reason,
identical files within a batch are all processed. A new batch can only be mistaken for a replay if
one of its files has exactly the same rows as an earlier file. Explicit batch IDs prevent this.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.ranking import with_row_number
from reelwise.session import materialize
from reelwise.sources.inputs import FILE
from reelwise.sources.versions import Version

LEDGER = "applied_files"


class PendingBatch(NamedTuple):
    """Rows to merge, and the updated file ledger to commit with the result as ``LEDGER``."""

    rows: DataFrame
    ledger: DataFrame


def get_pending_batch(
    incoming_df: DataFrame, state: Version, batch_id: str | None = None
) -> PendingBatch | None:
    """Return the rows from ``Inputs.read_by_file`` not yet merged into ``state``, or None.

    If ``batch_id`` is set, only the ID is compared: all files are new unless it was already merged.
    """
    files = _fingerprint_files(incoming_df).withColumn(
        "batch_id", F.lit(batch_id).cast("string")
    )
    if LEDGER not in state.schemas:
        return PendingBatch(incoming_df.drop(FILE), files)
    ledger = state.read(LEDGER)
    join_keys = ["digest", "copy"] if batch_id is None else ["batch_id"]
    new_files = materialize(files.join(ledger, join_keys, "left_anti"))
    if new_files.isEmpty():
        return None
    return PendingBatch(
        incoming_df.join(new_files, FILE, "left_semi").drop(FILE),
        ledger.unionByName(new_files),
    )


def _fingerprint_files(incoming_df: DataFrame) -> DataFrame:
    """Compute each file's ``digest`` and its row number (``copy``) among files with that digest."""
    columns = [F.col(f"`{name}`") for name in incoming_df.columns if name != FILE]
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_inputs = [*columns, *map(F.isnull, columns)]
    hash_sums = (
        F.sum(F.xxhash64(F.lit(salt), *hash_inputs).cast("decimal(28, 0)"))
        for salt in range(2)
    )
    digests = incoming_df.groupBy(FILE).agg(
        F.sha2(F.concat_ws(":", *hash_sums), 256).alias("digest")
    )
    return with_row_number(digests, ["digest"], [FILE], "copy")
