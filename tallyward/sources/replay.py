"""Replay historical rows as a stream, to test a streaming job or backfill its tables."""

import json
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_micros

from tallyward.sources.folders import Folder
from tallyward.sources.loose_files import ANY_FILE_AGE

DEFAULT_NUM_BATCHES = 3


def replay_as_stream(
    df: DataFrame,
    arrival_col: str,
    staging_dir: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay `df` as a stream of about `num_batches` micro-batches, ordered by `arrival_col`.

    The rows are first written to `staging_dir`. Later calls with the same directory write only the missing
    batches, so a job that resumes from its checkpoint sees each row once.
    """
    spark = df.sparkSession
    folder = Folder(df.sparkSession, staging_dir)
    arrival_micros = unix_micros(arrival_col)
    if not folder.has("cuts.json"):
        probabilities = [(i + 1) / num_batches for i in range(num_batches)]
        quantiles = (
            df.agg(percentile_approx(arrival_micros, probabilities)).first()[0] or []
        )
        folder.add_note("cuts.json", json.dumps(quantiles[:-1]))
    cutoffs = json.loads(folder.read_note("cuts.json"))

    batch_id_expr = sum(
        ((arrival_micros > cutoff).cast("int") for cutoff in cutoffs), lit(0)
    )
    for batch_id in range(len(cutoffs) + 1):
        if not folder.has(f"rows/{batch_id}/_SUCCESS"):
            df.filter(batch_id_expr == batch_id).write.parquet(
                f"{staging_dir}/rows/{batch_id}", mode="append"
            )

    read_options = {"schema": df.schema, "recursiveFileLookup": True}
    staged_df = spark.read.load(f"{staging_dir}/rows", "parquet", **read_options)
    num_files = staged_df.select("_metadata.file_path").distinct().count()
    stream_options = {
        "maxFilesPerTrigger": ceil(max(num_files, 1) / num_batches),
        "maxFileAge": ANY_FILE_AGE,
    }
    return spark.readStream.load(
        f"{staging_dir}/rows", "parquet", **read_options, **stream_options
    )
