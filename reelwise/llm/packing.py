"""Pack documents into training sequences by concatenating and chunking their tokens.

The first pass tokenises each partition and saves every document's offset within it. Prefix sums
over the partition totals convert those to global offsets, and the second pass splits the token
stream into fixed-length windows. No tokens are shuffled, and only the last sequence can be short.
"""

import os
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelwise.llm.batches import TEXT_BATCH_BYTES, iter_text_batches
from reelwise.llm.sharing import broadcast_model
from reelwise.llm.tokens import ID_TYPE, Encoder
from reelwise.sources.sinks import literal_frame, saved

TOKENIZER_FILE = "byte_bpe_50k.json"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike | None = None,
    sequence_length: int = 1024,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenise documents and split them at sequence boundaries, returning one row per segment.

    Returns ``doc_id, start`` (token offset in the document), ``length, doc_tokens, sequence_id,
    offset`` (token offset in the sequence) and ``ids`` (little-endian unsigned 32-bit integers).
    Every document ends with ``separator_id``. The tokenizer is loaded from a ``tokenizers`` file,
    by default ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``; the file is only needed on the driver.

    Documents are packed in input order. A null or empty text produces only the separator, and a
    long text spans as many sequences as needed. All rows are packed, including duplicates and rows
    with a null id. Other columns are ignored, and empty input gives empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    encoder = Encoder(Tokenizer.from_file(str(path)))
    tokenised = saved(_tokenise(docs, encoder, separator_id))
    with_offsets = tokenised.join(
        F.broadcast(_compute_partition_offsets(tokenised)), "part"
    ).selectExpr("doc_id", "doc_tokens", "ids", "part_start + local_start AS position")
    windows = with_offsets.selectExpr(
        "*",
        f"""explode(sequence(
            position DIV {sequence_length}, (position + doc_tokens - 1) DIV {sequence_length}
        )) AS sequence_id""",
    )
    window_start = F.col("sequence_id") * sequence_length - F.col("position")
    start = F.greatest(window_start, F.lit(0))
    length = F.least(window_start + sequence_length, F.col("doc_tokens")) - start
    byte_offset, n_bytes = (
        (count * ID_TYPE.itemsize).cast("int") for count in (start, length)
    )
    return windows.select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (start - window_start).alias("offset"),
        F.substring("ids", byte_offset + 1, n_bytes).alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate segments into ``sequence_id, n_tokens, ids, boundaries`` rows for a data loader.

    ``boundaries`` lists ``doc_id, start, offset, length`` in order, for attention masks. A short
    sequence is padded to ``sequence_length`` unless its length is a power of two.
    """
    segment = F.struct("offset", "doc_id", "start", "length", "ids")
    grouped = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(segment)).alias("pieces"),
    )
    ids = F.aggregate("pieces", F.lit(b""), lambda acc, x: F.concat(acc, x["ids"]))
    is_power_of_two = F.bit_count("n_tokens") == 1
    padded_length = F.when(is_power_of_two, F.col("n_tokens")).otherwise(
        sequence_length
    )
    n_bytes = (padded_length * ID_TYPE.itemsize).cast("int")
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, n_bytes, F.lit(_token_id_to_bytes(pad_id))).alias("ids"),
        F.transform("pieces", lambda x: x.dropFields("ids")).alias("boundaries"),
    )


def _token_id_to_bytes(token_id: int) -> bytes:
    return np.array(token_id, ID_TYPE).tobytes()


def _tokenise(docs: DataFrame, encoder: Encoder, separator_id: int) -> DataFrame:
    encoder_bc = broadcast_model(docs.sparkSession, encoder)

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            row_offset = 0
            for text_batch in iter_text_batches(batch["text"], 2 * TEXT_BATCH_BYTES):
                ids = encoder_bc.value.encode(*text_batch).cast(pa.binary())
                ids = pc.binary_join_element_wise(
                    ids, _token_id_to_bytes(separator_id), b""
                )
                counts = (
                    pc.binary_length(ids).to_numpy().astype(np.int64)
                    // ID_TYPE.itemsize
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(row_offset, len(ids)),
                        "part": np.full(
                            len(ids), TaskContext.get().partitionId(), np.int32
                        ),
                        "local_start": token_offset + counts.cumsum() - counts,
                        "doc_tokens": counts,
                        "ids": ids,
                    }
                )
                token_offset = token_offset + counts.sum()
                row_offset = row_offset + len(ids)

    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    id_type = texts.schema[0].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, part int, local_start long, doc_tokens long, ids binary"
    )
    return texts.mapInArrow(tokenise_partition, schema)


def _compute_partition_offsets(tokenised: DataFrame) -> DataFrame:
    """Return each partition's global token offset, as one small row per first-pass task."""
    totals = dict(sorted(tokenised.groupBy("part").agg(F.sum("doc_tokens")).collect()))
    offsets = zip(totals, accumulate(totals.values(), initial=0), strict=False)
    return literal_frame(tokenised.sparkSession, offsets, "part int, part_start long")
