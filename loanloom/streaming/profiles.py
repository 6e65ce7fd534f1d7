"""Streaming jobs that maintain column ranges and categorical vocabularies."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs import job
from loanloom.operators.columns import get_categorical_columns
from loanloom.operators.frames import aggregate
from loanloom.operators.profiling import column_ranges
from loanloom.operators.ranking import with_row_numbers
from loanloom.operators.vocabulary import unpivot_categoricals
from loanloom.sources.store import Store
from loanloom.sources.tables import LABEL, FILE_POSITION, TRAINING_APPLICANTS
from loanloom.streaming.runner import (
    FILES_PER_BATCH,
    read_table_stream,
    run_stream_to_store,
)


@job
def stream_column_ranges(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: float | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Track the column ranges of incoming card statements and the narrowest types that fit them."""
    statements = read_table_stream(
        spark, input_dir, "credit_card", files_per_batch, schema
    )
    ranges = column_ranges(statements, skip=[FILE_POSITION]).drop(
        "is_integer", "n_missing"
    )

    def overwrite_ranges(store: Store, profile: DataFrame) -> None:
        store.write("card_ranges", profile)

    store = run_stream_to_store(
        "card_ranges", ranges, "complete", overwrite_ranges, output_dir, poll_seconds
    )
    return store.read("card_ranges")


@job
def stream_label_codes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: float | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Maintain label encodings and target counts for the applicants' categorical values.

    Codes follow source file order, not arrival order. One late row can shift all of a
    column's codes, so every micro-batch re-encodes the entire vocabulary.
    """
    applicants = read_table_stream(
        spark, input_dir, TRAINING_APPLICANTS, files_per_batch, schema
    )
    counts = aggregate(
        unpivot_categoricals(
            applicants, get_categorical_columns(applicants), [FILE_POSITION, LABEL]
        ),
        ["column_name", "value"],
        f"min({FILE_POSITION}) AS first_pos",
        "count(*) AS n_applicants",
        f"count_if({LABEL} = 1) AS n_defaults",
    )

    def overwrite_vocabulary(store: Store, vocabulary: DataFrame) -> None:
        encoded_df = with_row_numbers(
            vocabulary, ["column_name"], {"code": "first_pos"}
        )
        store.write(
            "vocabulary",
            encoded_df.select(
                "column_name",
                "value",
                "first_pos",
                "code",
                "n_applicants",
                "n_defaults",
            ),
        )

    store = run_stream_to_store(
        "vocabulary", counts, "complete", overwrite_vocabulary, output_dir, poll_seconds
    )
    return store.read("vocabulary")
