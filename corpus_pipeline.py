"""Build packed training sequences from a folder of raw documents: clean, deduplicate, mix and pack."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.llm import stages

STAGES = [
    ("quality_rules", stages.keep_clean_text),
    ("line_dedup", stages.drop_repeated_lines),
    ("near_duplicates", stages.drop_near_duplicates),
    ("source_mixing", stages.mix_to_weights),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table in `sf_dir` and return each chunk's position in its sequence."""
    return stages.run_stages(spark, sf_dir, STAGES)
